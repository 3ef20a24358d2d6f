-- Each account's public record as a JSON object.
SELECT id, CAST(json_object('id', id, 'username', username, 'email', email) AS VARCHAR) AS json
FROM accounts
