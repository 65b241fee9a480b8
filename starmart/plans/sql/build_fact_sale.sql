-- fact_sale: each staged row that finds all seven dimensions, with their ids.
WITH t AS ({{stage_sales}}),
p AS ({{keyed_feed}}),
c AS (SELECT email, row_number() OVER (ORDER BY email) AS customer_id FROM (SELECT DISTINCT customer_email AS email FROM p WHERE customer_email IS NOT NULL)),
se AS (SELECT email, row_number() OVER (ORDER BY email) AS seller_id FROM (SELECT DISTINCT seller_email AS email FROM p WHERE seller_email IS NOT NULL)),
st AS (SELECT email, row_number() OVER (ORDER BY email) AS store_id FROM (SELECT DISTINCT store_email AS email FROM p WHERE store_email IS NOT NULL)),
su AS (SELECT email, row_number() OVER (ORDER BY email) AS supplier_id FROM (SELECT DISTINCT supplier_email AS email FROM p WHERE supplier_email IS NOT NULL)),
pe AS (SELECT k, row_number() OVER (ORDER BY k) AS pet_id FROM (SELECT DISTINCT pet_key AS k FROM p)),
pr AS (SELECT k, row_number() OVER (ORDER BY k) AS product_id FROM (SELECT DISTINCT product_key AS k FROM p))
SELECT CAST(p.stage_id AS BIGINT) AS sale_id, CAST(p.stage_id AS BIGINT) AS source_stage_id,
       p.id AS source_sale_id,
       CAST(year(p.sale_dt) * 10000 + month(p.sale_dt) * 100 + day(p.sale_dt) AS INTEGER) AS sale_date_id,
       CAST(c.customer_id AS BIGINT) AS customer_id, CAST(se.seller_id AS BIGINT) AS seller_id,
       CAST(st.store_id AS BIGINT) AS store_id, CAST(su.supplier_id AS BIGINT) AS supplier_id,
       CAST(pr.product_id AS BIGINT) AS product_id, CAST(pe.pet_id AS BIGINT) AS pet_id,
       p.sale_quantity, p.sale_total_price
FROM p
JOIN c ON p.customer_email = c.email
JOIN se ON p.seller_email = se.email
JOIN st ON p.store_email = st.email
JOIN su ON p.supplier_email = su.email
JOIN pe ON p.pet_key = pe.k
JOIN pr ON p.product_key = pr.k
WHERE p.sale_dt IS NOT NULL
