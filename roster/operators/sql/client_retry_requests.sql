-- Requests repeating an earlier one (same op, user_id, query, body) within
-- sixty seconds, with the first seq of their chain.
WITH req AS (SELECT DISTINCT seq, received_at, op, user_id, query, body FROM account_requests),
g AS (
    SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                     OR received_at - lag(received_at) OVER w > INTERVAL 60 SECOND THEN 1 ELSE 0 END AS starts
    FROM req WINDOW w AS (PARTITION BY op, user_id, query, body ORDER BY seq)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY op, user_id, query, body ORDER BY seq) AS chain FROM g)
SELECT seq, op, first_seq FROM (
    SELECT seq, op, starts, min(seq) OVER (PARTITION BY op, user_id, query, body, chain) AS first_seq FROM n
) WHERE starts = 0
