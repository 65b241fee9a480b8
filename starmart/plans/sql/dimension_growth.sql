-- New members per keyed dimension and feed file: the file of the lowest stage id holding each natural key.
WITH t AS ({{stage_sales}}),
p AS ({{keyed_feed}}),
pairs AS (
  SELECT 'dim_customer' AS table_name, customer_email AS natural_key, stage_id, source_file FROM p
  UNION ALL SELECT 'dim_seller', seller_email, stage_id, source_file FROM p
  UNION ALL SELECT 'dim_store', store_email, stage_id, source_file FROM p
  UNION ALL SELECT 'dim_supplier', supplier_email, stage_id, source_file FROM p
  UNION ALL SELECT 'dim_pet', pet_key, stage_id, source_file FROM p
  UNION ALL SELECT 'dim_product', product_key, stage_id, source_file FROM p),
firsts AS (
  SELECT table_name, natural_key, arg_min(source_file, stage_id) AS source_file
  FROM pairs WHERE natural_key IS NOT NULL GROUP BY 1, 2),
counts AS (SELECT table_name, source_file, count(*) AS n FROM firsts GROUP BY 1, 2),
files AS (
  SELECT source_file, unnest(['dim_customer', 'dim_seller', 'dim_store', 'dim_supplier', 'dim_pet', 'dim_product']) AS table_name
  FROM (SELECT DISTINCT source_file FROM p))
SELECT files.table_name, files.source_file, CAST(coalesce(counts.n, 0) AS BIGINT) AS new_members
FROM files
LEFT JOIN counts ON counts.table_name = files.table_name AND counts.source_file IS NOT DISTINCT FROM files.source_file
