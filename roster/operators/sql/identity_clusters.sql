-- Connected components of accounts linked by folded email or by equal
-- non-empty username; components of two or more accounts.
WITH RECURSIVE a AS (
    SELECT id, username,
           translate(trim(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fe
    FROM accounts
),
edges AS (
    SELECT x.id AS src, y.id AS dst FROM a x JOIN a y ON x.fe = y.fe AND x.id <> y.id
    UNION
    SELECT x.id, y.id FROM a x JOIN a y ON x.username = y.username AND x.username <> '' AND x.id <> y.id
),
reach(id, label) AS (
    SELECT id, id FROM a
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.id
),
comp AS (SELECT id, min(label) AS cluster_id FROM reach GROUP BY id),
sized AS (SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM comp)
SELECT id, cluster_id, size FROM sized WHERE size >= 2
