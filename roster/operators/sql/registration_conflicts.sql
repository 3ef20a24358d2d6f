-- Well-formed registrations with both keys: is the username or the email
-- already held by the starting table.
WITH req AS (SELECT DISTINCT seq, body FROM account_requests WHERE op = 'register'),
dec AS (
    SELECT seq, body,
           coalesce(try(json_type(body)) = 'OBJECT'
                    AND try(len(json_keys(body)) = len(list_distinct(json_keys(body)))), false) AS valid
    FROM req
),
f AS (
    SELECT seq, try(json_extract_string(body, '$."username"')) AS username,
           try(json_extract_string(body, '$."email"')) AS email
    FROM dec
    WHERE valid AND try(json_exists(body, '$."username"')) AND try(json_exists(body, '$."email"'))
)
SELECT seq,
       coalesce(username IN (SELECT username FROM accounts), false) AS username_taken,
       coalesce(email IN (SELECT email FROM accounts), false) AS email_taken,
       coalesce(username IN (SELECT username FROM accounts), false)
           OR coalesce(email IN (SELECT email FROM accounts), false) AS taken
FROM f
