-- dim_pet: one member per pet_key, attributes of the lowest stage id, ids in key order.
WITH t AS ({{stage_sales}}),
p AS ({{keyed_feed}}),
m AS (SELECT pet_key AS k, arg_min(struct_pack(pet_key := pet_key, pet_type := customer_pet_type, pet_name := customer_pet_name, pet_breed := customer_pet_breed, customer_email := customer_email), stage_id) AS v FROM p
      WHERE pet_key IS NOT NULL GROUP BY pet_key)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS pet_id, m.v.pet_key AS pet_key, m.v.pet_type AS pet_type, m.v.pet_name AS pet_name, m.v.pet_breed AS pet_breed, m.v.customer_email AS customer_email
FROM m
