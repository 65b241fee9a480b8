-- dim_customer: one member per customer_email, attributes of the lowest stage id, ids in key order.
WITH t AS ({{stage_sales}}),
p AS ({{keyed_feed}}),
m AS (SELECT customer_email AS k, arg_min(struct_pack(first_name := customer_first_name, last_name := customer_last_name, age := customer_age, email := customer_email, country := customer_country, postal_code := customer_postal_code), stage_id) AS v FROM p
      WHERE customer_email IS NOT NULL GROUP BY customer_email)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS customer_id, m.v.first_name AS first_name, m.v.last_name AS last_name, m.v.age AS age, m.v.email AS email, m.v.country AS country, m.v.postal_code AS postal_code
FROM m
