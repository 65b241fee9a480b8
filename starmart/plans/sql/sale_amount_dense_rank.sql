-- Every fact row with its dense rank by amount (descending, NULL last), then date id.
SELECT CAST(sale_id AS BIGINT) AS sale_id, sale_total_price, sale_date_id,
       CAST(dense_rank() OVER (ORDER BY sale_total_price DESC NULLS LAST, sale_date_id ASC NULLS LAST) AS INTEGER) AS amount_rank,
       dense_rank() OVER (ORDER BY sale_total_price DESC NULLS LAST, sale_date_id ASC NULLS LAST) <= 100 AS is_top_100
FROM fact_sale
