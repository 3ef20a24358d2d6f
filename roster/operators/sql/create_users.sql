-- Every stored account row as it is.
SELECT id, username, email, password FROM accounts
