-- Charged amounts against list prices, per seller.
WITH r AS (SELECT *, product_price * sale_quantity AS listed FROM ({{sales_enriched}})
           WHERE product_price IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL)
SELECT seller_id, seller_email, count(*) AS orders_count, sum(listed) AS list_value, sum(sale_total_price) AS charged,
       round(CAST((sum(listed) - sum(sale_total_price)) * 100 AS DOUBLE) / nullif(sum(listed), 0), 2) AS discount_percent,
       count(*) FILTER (sale_total_price > listed) AS overcharged_orders,
       coalesce(sum(sale_total_price - listed) FILTER (sale_total_price > listed), 0) AS overcharged_amount
FROM r GROUP BY seller_id, seller_email
