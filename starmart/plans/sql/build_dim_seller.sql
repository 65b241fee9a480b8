-- dim_seller: one member per seller_email, attributes of the lowest stage id, ids in key order.
WITH t AS ({{stage_sales}}),
p AS ({{keyed_feed}}),
m AS (SELECT seller_email AS k, arg_min(struct_pack(first_name := seller_first_name, last_name := seller_last_name, email := seller_email, country := seller_country, postal_code := seller_postal_code), stage_id) AS v FROM p
      WHERE seller_email IS NOT NULL GROUP BY seller_email)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS seller_id, m.v.first_name AS first_name, m.v.last_name AS last_name, m.v.email AS email, m.v.country AS country, m.v.postal_code AS postal_code
FROM m
