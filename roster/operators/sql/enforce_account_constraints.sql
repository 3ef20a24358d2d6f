-- Accounts that the declared rules accept, and why the others are rejected.
WITH h AS (
    SELECT email, min(id) AS holder FROM accounts
    WHERE username IS NOT NULL AND email IS NOT NULL AND password IS NOT NULL GROUP BY email
), j AS (
    SELECT a.id, h.holder,
           CASE WHEN username IS NULL OR a.email IS NULL OR password IS NULL THEN 'null_value'
                WHEN a.id <> h.holder THEN 'email_taken' END AS reason
    FROM accounts a LEFT JOIN h ON a.email = h.email
)
SELECT id, reason IS NULL AS accepted, reason, CASE WHEN reason = 'email_taken' THEN holder END AS holder_id FROM j
