-- The twenty most frequent search texts, ties by UTF-8 byte order.
WITH req AS (SELECT DISTINCT seq, coalesce(query, '') AS query FROM account_requests WHERE op = 'search'),
c AS (SELECT query, count(*) AS requests FROM req GROUP BY query)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, encode(query)) AS INTEGER) AS rank, query, requests
FROM c ORDER BY rank LIMIT 20
