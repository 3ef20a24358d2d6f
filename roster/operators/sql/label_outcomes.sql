-- Outcomes decided by the body alone: 400 for a bad body, 500 when a
-- required key is absent, else undecided (nulls).
WITH req AS (
    SELECT DISTINCT seq, op, body FROM account_requests
    WHERE op IN ('register', 'login', 'update', 'change_password')
),
dec AS (SELECT seq, op, body, coalesce(try(json_type(body)) = 'OBJECT' AND try(len(json_keys(body)) = len(list_distinct(json_keys(body)))), false) AS valid FROM req),
k AS (
    SELECT seq, op, valid,
           coalesce(try(json_exists(body, '$."username"')), false) AS u,
           coalesce(try(json_exists(body, '$."email"')), false) AS e,
           coalesce(try(json_exists(body, '$."old_password"')), false) AS o
    FROM dec
),
s AS (
    SELECT seq, op,
           CASE WHEN NOT valid THEN 400
                WHEN op = 'register' AND NOT (u AND e) THEN 500
                WHEN op = 'login' AND NOT e THEN 500
                WHEN op = 'change_password' AND NOT o THEN 500 END AS status
    FROM k
)
SELECT seq, op, status,
       CASE status WHEN 400 THEN 'Malformed JSON' WHEN 500 THEN 'Invalid request' END AS message
FROM s
