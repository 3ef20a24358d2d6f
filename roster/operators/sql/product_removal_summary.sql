-- Per product: first and last removal day, record count and the feeds that removed it.
WITH r AS (
  SELECT feed, removed_on,
    CASE
      WHEN json_type(record, '$.productId') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(json_extract(record, '$.productId') AS BIGINT)
      WHEN json_type(record, '$.productId') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(record, '$.productId'), '[0-9]+')
        THEN TRY_CAST(json_extract_string(record, '$.productId') AS BIGINT)
    END AS product_id
  FROM feed_store
)
SELECT product_id, min(removed_on) AS first_removed_on, max(removed_on) AS last_removed_on,
       count(*) AS removals, list_sort(list_distinct(list(feed))) AS feeds
FROM r WHERE product_id IS NOT NULL GROUP BY product_id
