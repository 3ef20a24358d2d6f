-- Per feed and top-level key of its object records: how often present,
-- null, and the JSON types of its other values.
WITH r AS (
    SELECT row_number() OVER () AS rid, feed, record FROM feed_store
    WHERE try(json_type(record)) = 'OBJECT'
),
k AS (SELECT rid, feed, record, unnest(json_keys(record)) AS field FROM r),
t AS (
    SELECT DISTINCT rid, feed, field,
           CASE json_type(record, '$."' || field || '"')
                WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS jt
    FROM k
)
SELECT feed, field, count(*) AS present, count(*) FILTER (WHERE jt = 'null') AS nulls,
       coalesce(list_sort(list_distinct(list(jt) FILTER (WHERE jt <> 'null'))), []) AS types
FROM t GROUP BY feed, field
