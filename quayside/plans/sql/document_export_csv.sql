SELECT id, type, title, plot, image_url,
  CAST(to_json(directors) AS VARCHAR) AS directors, CAST(to_json(actors) AS VARCHAR) AS actors,
  CAST(to_json(genres) AS VARCHAR) AS genres,
  strftime(release_date, '%Y-%m-%dT%H:%M:%SZ') AS release_date,
  CAST(rating AS VARCHAR) AS rating, CAST(rank AS VARCHAR) AS rank, CAST(year AS VARCHAR) AS year,
  CAST(running_time_secs AS VARCHAR) AS running_time_secs
FROM movies
