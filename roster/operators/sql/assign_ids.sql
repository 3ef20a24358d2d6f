-- Well-formed registrations with all three values, numbered after the
-- table's highest id in seq order.
WITH req AS (SELECT DISTINCT seq, body FROM account_requests WHERE op = 'register'),
dec AS (
    SELECT seq, body,
           coalesce(try(json_type(body)) = 'OBJECT'
                    AND try(len(json_keys(body)) = len(list_distinct(json_keys(body)))), false) AS valid
    FROM req
),
f AS (
    SELECT seq FROM dec
    WHERE valid
      AND try(json_extract_string(body, '$."username"')) IS NOT NULL
      AND try(json_extract_string(body, '$."email"')) IS NOT NULL
      AND try(json_extract_string(body, '$."password"')) IS NOT NULL
)
SELECT seq, coalesce((SELECT max(id) FROM accounts), 0) + row_number() OVER (ORDER BY seq) AS id
FROM f
