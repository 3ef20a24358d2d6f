-- Requests whose client clock is over an hour behind or a minute ahead.
WITH req AS (SELECT DISTINCT seq, op, received_at, sent_at FROM account_requests WHERE sent_at IS NOT NULL),
l AS (
    SELECT seq, op,
           CAST(trunc(epoch_us(received_at - sent_at) / 1000000.0) AS BIGINT) AS lag_seconds
    FROM req
)
SELECT seq, op, lag_seconds, CASE WHEN lag_seconds > 3600 THEN 'late' ELSE 'ahead' END AS kind
FROM l WHERE lag_seconds > 3600 OR lag_seconds < -60
