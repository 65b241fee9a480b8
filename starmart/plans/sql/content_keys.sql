-- Product and pet content keys of every feed row.
WITH t AS (SELECT source_file, nullif(id, '') AS raw_id,
       CASE WHEN regexp_matches(regexp_replace(nullif(id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?\d*(\.\d*)?$') AND regexp_matches(regexp_replace(nullif(id, ''), '^\s+|\s+$', '', 'g'), '\d') THEN TRY_CAST(regexp_extract(regexp_replace(nullif(id, ''), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(nullif(id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(nullif(id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS INTEGER) END AS id,
       nullif(customer_first_name, '') AS customer_first_name,
       nullif(customer_last_name, '') AS customer_last_name,
       CASE WHEN regexp_matches(regexp_replace(nullif(customer_age, ''), '^\s+|\s+$', '', 'g'), '^[+-]?\d*(\.\d*)?$') AND regexp_matches(regexp_replace(nullif(customer_age, ''), '^\s+|\s+$', '', 'g'), '\d') THEN TRY_CAST(regexp_extract(regexp_replace(nullif(customer_age, ''), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(nullif(customer_age, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(nullif(customer_age, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS INTEGER) END AS customer_age,
       nullif(customer_email, '') AS customer_email,
       nullif(customer_country, '') AS customer_country,
       nullif(customer_postal_code, '') AS customer_postal_code,
       nullif(customer_pet_type, '') AS customer_pet_type,
       nullif(customer_pet_name, '') AS customer_pet_name,
       nullif(customer_pet_breed, '') AS customer_pet_breed,
       nullif(seller_first_name, '') AS seller_first_name,
       nullif(seller_last_name, '') AS seller_last_name,
       nullif(seller_email, '') AS seller_email,
       nullif(seller_country, '') AS seller_country,
       nullif(seller_postal_code, '') AS seller_postal_code,
       nullif(product_name, '') AS product_name,
       nullif(product_category, '') AS product_category,
       CASE WHEN regexp_matches(regexp_replace(nullif(product_price, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(nullif(product_price, ''), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS product_price,
       CASE WHEN regexp_matches(regexp_replace(nullif(product_quantity, ''), '^\s+|\s+$', '', 'g'), '^[+-]?\d*(\.\d*)?$') AND regexp_matches(regexp_replace(nullif(product_quantity, ''), '^\s+|\s+$', '', 'g'), '\d') THEN TRY_CAST(regexp_extract(regexp_replace(nullif(product_quantity, ''), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(nullif(product_quantity, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(nullif(product_quantity, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS INTEGER) END AS product_quantity,
       nullif(sale_date, '') AS sale_date,
       CASE WHEN regexp_matches(regexp_replace(nullif(sale_customer_id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?\d*(\.\d*)?$') AND regexp_matches(regexp_replace(nullif(sale_customer_id, ''), '^\s+|\s+$', '', 'g'), '\d') THEN TRY_CAST(regexp_extract(regexp_replace(nullif(sale_customer_id, ''), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(nullif(sale_customer_id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(nullif(sale_customer_id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS INTEGER) END AS sale_customer_id,
       CASE WHEN regexp_matches(regexp_replace(nullif(sale_seller_id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?\d*(\.\d*)?$') AND regexp_matches(regexp_replace(nullif(sale_seller_id, ''), '^\s+|\s+$', '', 'g'), '\d') THEN TRY_CAST(regexp_extract(regexp_replace(nullif(sale_seller_id, ''), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(nullif(sale_seller_id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(nullif(sale_seller_id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS INTEGER) END AS sale_seller_id,
       CASE WHEN regexp_matches(regexp_replace(nullif(sale_product_id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?\d*(\.\d*)?$') AND regexp_matches(regexp_replace(nullif(sale_product_id, ''), '^\s+|\s+$', '', 'g'), '\d') THEN TRY_CAST(regexp_extract(regexp_replace(nullif(sale_product_id, ''), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(nullif(sale_product_id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(nullif(sale_product_id, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS INTEGER) END AS sale_product_id,
       CASE WHEN regexp_matches(regexp_replace(nullif(sale_quantity, ''), '^\s+|\s+$', '', 'g'), '^[+-]?\d*(\.\d*)?$') AND regexp_matches(regexp_replace(nullif(sale_quantity, ''), '^\s+|\s+$', '', 'g'), '\d') THEN TRY_CAST(regexp_extract(regexp_replace(nullif(sale_quantity, ''), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(nullif(sale_quantity, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(nullif(sale_quantity, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS INTEGER) END AS sale_quantity,
       CASE WHEN regexp_matches(regexp_replace(nullif(sale_total_price, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(nullif(sale_total_price, ''), '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) END AS sale_total_price,
       nullif(store_name, '') AS store_name,
       nullif(store_location, '') AS store_location,
       nullif(store_city, '') AS store_city,
       nullif(store_state, '') AS store_state,
       nullif(store_country, '') AS store_country,
       nullif(store_phone, '') AS store_phone,
       nullif(store_email, '') AS store_email,
       nullif(pet_category, '') AS pet_category,
       CASE WHEN regexp_matches(regexp_replace(nullif(product_weight, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(nullif(product_weight, ''), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS product_weight,
       nullif(product_color, '') AS product_color,
       nullif(product_size, '') AS product_size,
       nullif(product_brand, '') AS product_brand,
       nullif(product_material, '') AS product_material,
       nullif(product_description, '') AS product_description,
       CASE WHEN regexp_matches(regexp_replace(nullif(product_rating, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(nullif(product_rating, ''), '^\s+|\s+$', '', 'g') AS DECIMAL(3,2)) END AS product_rating,
       CASE WHEN regexp_matches(regexp_replace(nullif(product_reviews, ''), '^\s+|\s+$', '', 'g'), '^[+-]?\d*(\.\d*)?$') AND regexp_matches(regexp_replace(nullif(product_reviews, ''), '^\s+|\s+$', '', 'g'), '\d') THEN TRY_CAST(regexp_extract(regexp_replace(nullif(product_reviews, ''), '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || CASE WHEN regexp_extract(regexp_replace(nullif(product_reviews, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) = '' THEN '0' ELSE regexp_extract(regexp_replace(nullif(product_reviews, ''), '^\s+|\s+$', '', 'g'), '^[+-]?(\d*)', 1) END AS INTEGER) END AS product_reviews,
       nullif(product_release_date, '') AS product_release_date,
       nullif(product_expiry_date, '') AS product_expiry_date,
       nullif(supplier_name, '') AS supplier_name,
       nullif(supplier_contact, '') AS supplier_contact,
       nullif(supplier_email, '') AS supplier_email,
       nullif(supplier_phone, '') AS supplier_phone,
       nullif(supplier_address, '') AS supplier_address,
       nullif(supplier_city, '') AS supplier_city,
       nullif(supplier_country, '') AS supplier_country
      FROM sale_feed)
SELECT source_file, raw_id AS id, product_key, pet_key FROM ({{keyed_feed}})
