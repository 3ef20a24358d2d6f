-- Violations of the declared rules, one row per rule, zero counts included.
WITH counts AS (
    SELECT
        (SELECT count(*) FROM accounts WHERE id IN
            (SELECT id FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS id_unique,
        (SELECT count(*) FROM accounts WHERE email IN
            (SELECT email FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) AS email_unique,
        count(*) FILTER (WHERE id IS NULL) AS id_not_null,
        count(*) FILTER (WHERE username IS NULL) AS username_not_null,
        count(*) FILTER (WHERE email IS NULL) AS email_not_null,
        count(*) FILTER (WHERE password IS NULL) AS password_not_null,
        count(*) FILTER (WHERE length(username) > 80) AS username_length,
        count(*) FILTER (WHERE length(email) > 120) AS email_length,
        count(*) FILTER (WHERE length(password) > 200) AS password_length
    FROM accounts
)
SELECT rule, severity, violations FROM counts
CROSS JOIN LATERAL (VALUES
    ('id_unique', 'error', id_unique),
    ('email_unique', 'error', email_unique),
    ('id_not_null', 'error', id_not_null),
    ('username_not_null', 'error', username_not_null),
    ('email_not_null', 'error', email_not_null),
    ('password_not_null', 'error', password_not_null),
    ('username_length', 'warning', username_length),
    ('email_length', 'warning', email_length),
    ('password_length', 'warning', password_length)
) AS r(rule, severity, violations)
