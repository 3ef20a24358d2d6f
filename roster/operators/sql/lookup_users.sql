-- Each get request (each seq once) resolved to its account, or 404.
WITH req AS (SELECT DISTINCT seq, user_id FROM account_requests WHERE op = 'get')
SELECT r.seq,
       CASE WHEN a.id IS NULL THEN 404 ELSE 200 END AS status,
       r.user_id AS id, a.username, a.email
FROM req r LEFT JOIN accounts a ON a.id = r.user_id
