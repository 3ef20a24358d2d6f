-- Accounts per email domain: after the last '@', right-trimmed and A-Z folded.
SELECT CASE WHEN email LIKE '%@%'
            THEN translate(rtrim(string_split(email, '@')[-1]), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       END AS domain,
       count(*) AS accounts
FROM accounts GROUP BY 1
