-- dim_supplier: one member per supplier_email, attributes of the lowest stage id, ids in key order.
WITH t AS ({{stage_sales}}),
p AS ({{keyed_feed}}),
m AS (SELECT supplier_email AS k, arg_min(struct_pack(supplier_name := supplier_name, contact_name := supplier_contact, email := supplier_email, phone := supplier_phone, address := supplier_address, city := supplier_city, country := supplier_country), stage_id) AS v FROM p
      WHERE supplier_email IS NOT NULL GROUP BY supplier_email)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS supplier_id, m.v.supplier_name AS supplier_name, m.v.contact_name AS contact_name, m.v.email AS email, m.v.phone AS phone, m.v.address AS address, m.v.city AS city, m.v.country AS country
FROM m
