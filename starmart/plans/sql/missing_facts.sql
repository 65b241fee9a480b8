-- Staged rows that cannot reach the fact, with the first missing value.
WITH t AS ({{numbered_feed}}),
p AS ({{keyed_feed}})
SELECT CAST(stage_id AS BIGINT) AS stage_id, source_file, raw_id AS id,
       CASE WHEN customer_email IS NULL THEN 'customer_email'
            WHEN seller_email IS NULL THEN 'seller_email'
            WHEN store_email IS NULL THEN 'store_email'
            WHEN supplier_email IS NULL THEN 'supplier_email'
            ELSE 'sale_date' END AS reason
FROM p
WHERE customer_email IS NULL OR seller_email IS NULL OR store_email IS NULL
   OR supplier_email IS NULL OR sale_dt IS NULL
