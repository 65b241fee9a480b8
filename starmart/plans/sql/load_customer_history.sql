-- Versions of each customer's attributes: the warehouse's row first, then what each file states last.
WITH t AS ({{stage_sales}}),
first AS (SELECT email, NULL::TIMESTAMPTZ AS since, NULL AS file, first_name, last_name, age, country, postal_code
          FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY customer_id, first_name NULLS FIRST, last_name NULLS FIRST,
                  age NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST) AS n FROM dim_customer) WHERE n = 1),
stated AS (SELECT customer_email AS email, received_at::TIMESTAMPTZ AS since, source_file AS file, customer_first_name AS first_name,
                  customer_last_name AS last_name, customer_age AS age, customer_country AS country,
                  customer_postal_code AS postal_code
           FROM (SELECT *, row_number() OVER (PARTITION BY source_file, customer_email ORDER BY stage_id DESC) AS n FROM t
                 WHERE customer_email IS NOT NULL) JOIN feed_files ON file_name = source_file WHERE n = 1),
s AS (SELECT *, struct_pack(first_name, last_name, age, country, postal_code) AS state FROM (SELECT * FROM first UNION ALL SELECT * FROM stated)),
o AS (SELECT *, row_number() OVER w AS nth, lag(state) OVER w AS before FROM s
      WINDOW w AS (PARTITION BY email ORDER BY since NULLS FIRST, file NULLS FIRST))
SELECT email, CAST(row_number() OVER v AS INTEGER) AS version, first_name, last_name, age, country, postal_code,
       since::TIMESTAMP AS valid_from, (lead(since) OVER v)::TIMESTAMP AS valid_to, lead(nth) OVER v IS NULL AS is_current
FROM o WHERE nth = 1 OR state IS DISTINCT FROM before
WINDOW v AS (PARTITION BY email ORDER BY nth)
