-- Id-addressed requests naming no existing account.
SELECT DISTINCT r.seq, r.op, r.user_id
FROM account_requests r
WHERE r.op IN ('get', 'update', 'delete', 'change_password')
  AND (r.user_id IS NULL OR r.user_id NOT IN (SELECT id FROM accounts))
