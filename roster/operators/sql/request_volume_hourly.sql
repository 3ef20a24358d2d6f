-- Requests and distinct addressed accounts per hour and operation.
WITH req AS (SELECT DISTINCT seq, received_at, op, user_id FROM account_requests)
SELECT date_trunc('hour', received_at) AS hour, op, count(*) AS requests, count(DISTINCT user_id) AS accounts
FROM req GROUP BY 1, 2
