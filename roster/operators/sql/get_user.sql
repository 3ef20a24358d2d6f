-- The public record of account 1, or nothing.
SELECT id, username, email FROM accounts WHERE id = 1
