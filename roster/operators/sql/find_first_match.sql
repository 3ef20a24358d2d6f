-- The lowest-id account whose username or email equals the given ones.
SELECT id, username, email FROM accounts
WHERE username = 'ops_monitor' OR email = 'ops.monitor@console.example'
ORDER BY id LIMIT 1
