-- Accounts whose stored password can never verify.
SELECT id, CASE WHEN password IS NULL THEN 'null' ELSE 'format' END AS reason
FROM accounts
WHERE password IS NULL OR NOT regexp_full_match(password, 'sha256\$[^$]+\$[0-9a-f]{64}')
