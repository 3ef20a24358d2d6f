-- The lowest-id account holding exactly this email.
SELECT id, username, email FROM accounts
WHERE email = 'ops.monitor@console.example'
ORDER BY id LIMIT 1
