-- Outcome of every login request (each seq once) against the accounts.
-- A body counts only as a strict JSON object without repeated keys; the
-- account is the lowest id holding the exact email; a stored value
-- 'sha256$S$H' matches p when H is the hex HMAC-SHA256 of p keyed by S.
WITH req AS (
    SELECT DISTINCT seq, body FROM account_requests WHERE op = 'login'
),
dec AS (
    SELECT seq,
           coalesce(try(json_type(body)) = 'OBJECT'
                    AND try(len(json_keys(body)) = len(list_distinct(json_keys(body)))), false) AS valid,
           body
    FROM req
),
fields AS (
    SELECT seq, valid,
           valid AND coalesce(try(json_exists(body, '$."email"')), false) AS has_email,
           CASE WHEN valid THEN try(json_extract_string(body, '$."email"')) END AS email,
           CASE WHEN valid THEN try(json_extract_string(body, '$."password"')) END AS password
    FROM dec
),
owner AS (
    SELECT email, min(id) AS id FROM accounts GROUP BY email
),
acct AS (
    SELECT o.email, o.id, a.password AS stored,
           string_split(a.password, '$') AS parts
    FROM owner o JOIN accounts a ON a.id = o.id
),
joined AS (
    SELECT f.*, a.id AS acct_id, a.stored, a.parts
    FROM fields f LEFT JOIN acct a ON f.email = a.email
),
checked AS (
    SELECT *,
           CASE WHEN acct_id IS NOT NULL AND password IS NOT NULL AND len(parts) = 3 AND parts[1] = 'sha256'
                THEN parts[3] = lower(sha256(unhex(
                    array_to_string(list_transform(range(64), lambda i: lpad(hex(xor(('0x' || substr(rpad(hex(encode(parts[2])), 128, '0'), 2*i+1, 2))::INTEGER, 92)), 2, '0')), '')
                    || upper(sha256(unhex(
                        array_to_string(list_transform(range(64), lambda i: lpad(hex(xor(('0x' || substr(rpad(hex(encode(parts[2])), 128, '0'), 2*i+1, 2))::INTEGER, 54)), 2, '0')), '')
                        || hex(encode(password))))))))
                ELSE false END AS ok
    FROM joined
)
SELECT seq,
       CASE WHEN NOT valid THEN 400 WHEN NOT has_email THEN 500 WHEN acct_id IS NULL THEN 401
            WHEN password IS NULL THEN 500 WHEN NOT ok THEN 401 ELSE 200 END AS status,
       CASE WHEN NOT valid THEN 'Malformed JSON' WHEN NOT has_email THEN 'Invalid request'
            WHEN acct_id IS NULL THEN 'Invalid email or password' WHEN password IS NULL THEN 'Invalid request'
            WHEN NOT ok THEN 'Invalid email or password' ELSE 'Logged in successfully!' END AS message,
       CASE WHEN valid AND has_email AND acct_id IS NOT NULL AND password IS NOT NULL AND ok THEN acct_id END AS user_id
FROM checked
