-- The ten most addressed account ids, ties to the smaller id.
WITH req AS (SELECT DISTINCT seq, user_id FROM account_requests WHERE user_id IS NOT NULL),
c AS (SELECT user_id, count(*) AS requests FROM req GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_id) AS INTEGER) AS rank, user_id, requests
FROM c ORDER BY rank LIMIT 10
