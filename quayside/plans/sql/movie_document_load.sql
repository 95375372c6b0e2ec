SELECT id, type, title, plot, image_url, directors, actors, genres, release_date, rating, rank, year, running_time_secs
FROM movies
