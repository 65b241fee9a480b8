-- dim_product: one member per product_key, attributes of the lowest stage id, ids in key order.
WITH t AS ({{stage_sales}}),
p AS ({{keyed_feed}}),
m AS (SELECT product_key AS k, arg_min(struct_pack(product_key := product_key, product_name := product_name, product_category := product_category, pet_category := pet_category, supplier_email := supplier_email, product_price := product_price, stock_quantity := product_quantity, product_weight := product_weight, product_color := product_color, product_size := product_size, product_brand := product_brand, product_material := product_material, product_description := product_description, product_rating := product_rating, product_reviews := product_reviews, release_date := product_release_dt, expiry_date := product_expiry_dt), stage_id) AS v FROM p
      WHERE product_key IS NOT NULL GROUP BY product_key)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS product_id, m.v.product_key AS product_key, m.v.product_name AS product_name, m.v.product_category AS product_category, m.v.pet_category AS pet_category, m.v.supplier_email AS supplier_email, m.v.product_price AS product_price, m.v.stock_quantity AS stock_quantity, m.v.product_weight AS product_weight, m.v.product_color AS product_color, m.v.product_size AS product_size, m.v.product_brand AS product_brand, m.v.product_material AS product_material, m.v.product_description AS product_description, m.v.product_rating AS product_rating, m.v.product_reviews AS product_reviews, m.v.release_date AS release_date, m.v.expiry_date AS expiry_date
FROM m
