-- The ten sellers with the most records per feed, ties to the smaller seller id.
WITH c AS (
  SELECT feed, TRY_CAST(json_extract(record, '$.sellerId') AS BIGINT) AS seller_id, count(*) AS records
  FROM feed_store
  WHERE json_type(record, '$.sellerId') IN ('UBIGINT', 'BIGINT')
  GROUP BY ALL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY records DESC, seller_id) AS rank FROM c
)
SELECT feed, CAST(rank AS INTEGER) AS rank, seller_id, records FROM k WHERE rank <= 10
