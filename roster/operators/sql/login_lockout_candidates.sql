-- Accounts missed under two or more spellings of their email.
WITH req AS (SELECT DISTINCT seq, body FROM account_requests WHERE op = 'login'),
sent AS (
    SELECT seq, try(json_extract_string(body, '$."email"')) AS email FROM req
    WHERE coalesce(try(json_type(body)) = 'OBJECT'
                   AND try(len(json_keys(body)) = len(list_distinct(json_keys(body)))), false)
),
missed AS (
    SELECT email, translate(trim(email, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM sent WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM accounts WHERE email IS NOT NULL)
)
SELECT a.id, a.email, count(DISTINCT m.email) AS forms, count(*) AS failures
FROM accounts a JOIN missed m
  ON translate(trim(a.email, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = m.folded
GROUP BY a.id, a.email HAVING count(DISTINCT m.email) >= 2
