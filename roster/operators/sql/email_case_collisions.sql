-- Emails equal after trimming spaces and folding A-Z, shared by two or more accounts.
WITH f AS (
    SELECT id, translate(trim(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_email
    FROM accounts WHERE email IS NOT NULL
)
SELECT folded_email, count(*) AS accounts, list(id ORDER BY id) AS ids
FROM f GROUP BY folded_email HAVING count(*) > 1
