SELECT r.request_id, r.ts, a.account_id, a.name, a.email, a.created_at
FROM (SELECT DISTINCT ON (request_id) * FROM search_requests WHERE action = 'login') r
LEFT JOIN accounts a ON a.account_id = r.q
