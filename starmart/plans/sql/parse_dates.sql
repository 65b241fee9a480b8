-- The three feed dates parsed from M/d/yyyy text, beside the text.
SELECT source_file, id, sale_date, product_release_date, product_expiry_date,
       CASE WHEN regexp_matches(sale_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)') THEN CAST(try_strptime(lpad(regexp_extract(sale_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 3), 4, '0') || '-' || lpad(regexp_extract(sale_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 1), 2, '0') || '-' || lpad(regexp_extract(sale_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS sale_dt,
       CASE WHEN regexp_matches(product_release_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)') THEN CAST(try_strptime(lpad(regexp_extract(product_release_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 3), 4, '0') || '-' || lpad(regexp_extract(product_release_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 1), 2, '0') || '-' || lpad(regexp_extract(product_release_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS product_release_dt,
       CASE WHEN regexp_matches(product_expiry_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)') THEN CAST(try_strptime(lpad(regexp_extract(product_expiry_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 3), 4, '0') || '-' || lpad(regexp_extract(product_expiry_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 1), 2, '0') || '-' || lpad(regexp_extract(product_expiry_date, '^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(\D|$)', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS product_expiry_dt
FROM (SELECT source_file, nullif(id, '') AS id, nullif(sale_date, '') AS sale_date,
             nullif(product_release_date, '') AS product_release_date,
             nullif(product_expiry_date, '') AS product_expiry_date FROM sale_feed)
