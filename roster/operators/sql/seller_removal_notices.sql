-- Products per seller and day that need a warranty card, and those that need a larger image.
WITH r AS (
    SELECT feed, removed_on AS day,
           CASE WHEN json_type(record, '$.sellerId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(record, '$.sellerId') AS BIGINT) END AS seller_id,
           CASE WHEN json_type(record, '$.productId') IN ('UBIGINT', 'BIGINT')
                     OR (json_type(record, '$.productId') = 'VARCHAR' AND regexp_full_match(json_extract_string(record, '$.productId'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(record, '$.productId') AS BIGINT) END AS product_id
    FROM feed_store WHERE feed IN ('removed_products', 'removed_small_image') AND json_valid(record)
)
SELECT seller_id, day,
       coalesce(list_sort(list(DISTINCT product_id) FILTER (feed = 'removed_products')), []) AS need_card,
       coalesce(list_sort(list(DISTINCT product_id) FILTER (feed = 'removed_small_image')), []) AS need_image
FROM r WHERE seller_id IS NOT NULL AND product_id IS NOT NULL GROUP BY seller_id, day
