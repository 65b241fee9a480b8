-- A typed or staged feed (input view t) with parsed dates and both content keys.
SELECT *, sha256(concat_ws('||', coalesce(trim(CAST(product_name AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_category AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(pet_category AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(supplier_email AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_price AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_quantity AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_weight AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_color AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_size AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_brand AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_material AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_description AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_rating AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_reviews AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_release_dt AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(product_expiry_dt AS VARCHAR), ' '), '<NULL>'))) AS product_key,
       sha256(concat_ws('||', coalesce(trim(CAST(customer_pet_type AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(customer_pet_name AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(customer_pet_breed AS VARCHAR), ' '), '<NULL>'), coalesce(trim(CAST(customer_email AS VARCHAR), ' '), '<NULL>'))) AS pet_key
FROM (SELECT *, CASE WHEN regexp_matches(sale_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)') THEN CAST(try_strptime(lpad(regexp_extract(sale_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 3), 4, '0') || '-' || lpad(regexp_extract(sale_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 1), 2, '0') || '-' || lpad(regexp_extract(sale_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS sale_dt, CASE WHEN regexp_matches(product_release_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)') THEN CAST(try_strptime(lpad(regexp_extract(product_release_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 3), 4, '0') || '-' || lpad(regexp_extract(product_release_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 1), 2, '0') || '-' || lpad(regexp_extract(product_release_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS product_release_dt, CASE WHEN regexp_matches(product_expiry_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)') THEN CAST(try_strptime(lpad(regexp_extract(product_expiry_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 3), 4, '0') || '-' || lpad(regexp_extract(product_expiry_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 1), 2, '0') || '-' || lpad(regexp_extract(product_expiry_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS product_expiry_dt FROM t)
