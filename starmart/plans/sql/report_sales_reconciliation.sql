-- Revenue, quantity and order totals of each report against those of the flattened star.
WITH s AS ({{sales_enriched}}),
star AS (
  SELECT CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(38,2)) AS rev,
         CAST(coalesce(sum(sale_quantity), 0) AS BIGINT) AS qty, CAST(count(*) AS BIGINT) AS n
  FROM s
),
t AS (
  SELECT 'product_sales_report' AS report_name, sum(total_revenue) AS rev, sum(total_quantity_sold) AS qty, sum(orders_count) AS n FROM ({{product_sales_report}}) AS r
  UNION ALL SELECT 'customer_sales_report', sum(total_spent), sum(items_bought), sum(orders_count) FROM ({{customer_sales_report}}) AS r
  UNION ALL SELECT 'time_sales_report', sum(total_revenue), sum(total_quantity), sum(orders_count) FROM ({{time_sales_report}}) AS r
  UNION ALL SELECT 'store_sales_report', sum(total_revenue), sum(items_sold), sum(orders_count) FROM ({{store_sales_report}}) AS r
  UNION ALL SELECT 'supplier_sales_report', sum(total_revenue), sum(items_sold), sum(orders_count) FROM ({{supplier_sales_report}}) AS r
  UNION ALL SELECT 'product_quality_report', sum(total_revenue), sum(quantity_sold), sum(orders_count) FROM ({{product_quality_report}}) AS r
)
SELECT t.report_name,
       CAST(coalesce(t.rev, 0) AS DECIMAL(38,2)) AS revenue_total,
       CAST(coalesce(t.qty, 0) AS BIGINT) AS quantity_total,
       CAST(coalesce(t.n, 0) AS BIGINT) AS orders_total,
       CAST(coalesce(t.rev, 0) AS DECIMAL(38,2)) = star.rev AND CAST(coalesce(t.qty, 0) AS BIGINT) = star.qty
         AND CAST(coalesce(t.n, 0) AS BIGINT) = star.n AS matches
FROM t CROSS JOIN star
