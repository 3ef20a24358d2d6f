-- Sessions of each account's requests, split by gaps over thirty minutes.
WITH req AS (SELECT DISTINCT seq, received_at, op, user_id FROM account_requests WHERE user_id IS NOT NULL),
g AS (
    SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                     OR received_at - lag(received_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM req WINDOW w AS (PARTITION BY user_id ORDER BY seq)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY seq) AS session FROM g)
SELECT user_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS requests, list_sort(list_distinct(list(op))) AS ops
FROM n GROUP BY user_id, session
