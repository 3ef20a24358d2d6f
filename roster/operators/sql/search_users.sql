-- Accounts whose username or email contains 'MAR_' as a LIKE pattern,
-- folding only A-Z; no escape character.
SELECT id, username, email FROM accounts
WHERE translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%mar_%'
   OR translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%mar_%'
