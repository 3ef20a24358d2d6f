-- Products removed later than the first one of the same seller and folded name.
WITH r AS (
    SELECT removed_on, record FROM feed_store UNION ALL SELECT removed_on, record FROM feed_store_later
),
f AS (
    SELECT removed_on,
           CASE WHEN json_type(record, '$.productId') IN ('BIGINT', 'UBIGINT')
                  OR regexp_full_match(json_extract_string(record, '$.productId'), '[0-9]+')
                THEN try_cast(json_extract_string(record, '$.productId') AS BIGINT) END AS product_id,
           CASE WHEN json_type(record, '$.sellerId') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(record, '$.sellerId') AS BIGINT) END AS seller_id,
           CASE WHEN json_type(record, '$.productName') = 'VARCHAR'
                THEN translate(trim(json_extract_string(record, '$.productName'), E' \t\r\n'),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS product_name
    FROM r
    WHERE coalesce(try(json_type(record)) = 'OBJECT'
                   AND try(len(json_keys(record)) = len(list_distinct(json_keys(record)))), false)
),
p AS (
    SELECT seller_id, product_name, product_id, min(removed_on) AS first_removed_on FROM f
    WHERE product_id IS NOT NULL AND seller_id IS NOT NULL AND product_name <> '' GROUP BY ALL
),
o AS (
    SELECT *, first_value(product_id) OVER w AS original_id, first_value(first_removed_on) OVER w AS original_day
    FROM p WINDOW w AS (PARTITION BY seller_id, product_name ORDER BY first_removed_on, product_id)
)
SELECT seller_id, product_name, product_id, first_removed_on, original_id FROM o WHERE first_removed_on > original_day
