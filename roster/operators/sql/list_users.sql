-- Every account without its password.
SELECT id, username, email FROM accounts
