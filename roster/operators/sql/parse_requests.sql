-- Decoded bodies of the body-carrying requests (each seq once): a
-- presence flag and a text value per key; nothing for a bad body.
WITH req AS (
    SELECT DISTINCT seq, op, body FROM account_requests
    WHERE op IN ('register', 'login', 'update', 'change_password')
),
dec AS (SELECT seq, op, body, coalesce(try(json_type(body)) = 'OBJECT' AND try(len(json_keys(body)) = len(list_distinct(json_keys(body)))), false) AS valid FROM req)
SELECT seq, op, valid,
       valid AND coalesce(try(json_exists(body, '$."username"')), false) AS has_username,
       CASE WHEN valid THEN try(json_extract_string(body, '$."username"')) END AS username,
       valid AND coalesce(try(json_exists(body, '$."email"')), false) AS has_email,
       CASE WHEN valid THEN try(json_extract_string(body, '$."email"')) END AS email,
       valid AND coalesce(try(json_exists(body, '$."password"')), false) AS has_password,
       CASE WHEN valid THEN try(json_extract_string(body, '$."password"')) END AS password,
       valid AND coalesce(try(json_exists(body, '$."old_password"')), false) AS has_old_password,
       CASE WHEN valid THEN try(json_extract_string(body, '$."old_password"')) END AS old_password,
       valid AND coalesce(try(json_exists(body, '$."new_password"')), false) AS has_new_password,
       CASE WHEN valid THEN try(json_extract_string(body, '$."new_password"')) END AS new_password
FROM dec
