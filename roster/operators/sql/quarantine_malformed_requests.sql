-- Body-carrying requests whose body cannot be decoded, with the reason.
WITH req AS (
    SELECT DISTINCT seq, op, body FROM account_requests
    WHERE op IN ('register', 'login', 'update', 'change_password')
),
r AS (
    SELECT seq, op, body,
           CASE WHEN body IS NULL THEN 'null_body'
                WHEN trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty_body'
                WHEN NOT coalesce(try(json_valid(body)), false) THEN 'not_json'
                WHEN try(json_type(body)) = 'OBJECT'
                     AND try(len(json_keys(body)) <> len(list_distinct(json_keys(body)))) THEN 'duplicate_key'
                WHEN try(json_type(body)) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM req
)
SELECT seq, op, body, reason FROM r WHERE reason IS NOT NULL
