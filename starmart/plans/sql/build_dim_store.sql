-- dim_store: one member per store_email, attributes of the lowest stage id, ids in key order.
WITH t AS ({{stage_sales}}),
p AS ({{keyed_feed}}),
m AS (SELECT store_email AS k, arg_min(struct_pack(store_name := store_name, store_location := store_location, city := store_city, state := store_state, country := store_country, phone := store_phone, email := store_email), stage_id) AS v FROM p
      WHERE store_email IS NOT NULL GROUP BY store_email)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS store_id, m.v.store_name AS store_name, m.v.store_location AS store_location, m.v.city AS city, m.v.state AS state, m.v.country AS country, m.v.phone AS phone, m.v.email AS email
FROM m
