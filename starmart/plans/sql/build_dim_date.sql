-- dim_date: every observed sale, release or expiry date with its calendar parts.
WITH t AS ({{stage_sales}}),
p AS ({{keyed_feed}}),
d AS (SELECT DISTINCT full_date FROM (
        SELECT sale_dt AS full_date FROM p UNION ALL SELECT product_release_dt FROM p
        UNION ALL SELECT product_expiry_dt FROM p) WHERE full_date IS NOT NULL)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_id,
       full_date, CAST(day(full_date) AS INTEGER) AS day_number,
       CAST(month(full_date) AS INTEGER) AS month_number, monthname(full_date) AS month_name,
       CAST(quarter(full_date) AS INTEGER) AS quarter_number, CAST(year(full_date) AS INTEGER) AS year_number
FROM d
