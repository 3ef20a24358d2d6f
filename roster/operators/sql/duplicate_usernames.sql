-- Usernames held by two or more accounts, with their ids ascending.
SELECT username, count(*) AS accounts, list(id ORDER BY id) AS ids
FROM accounts WHERE username IS NOT NULL
GROUP BY username HAVING count(*) > 1
