-- Row counts of the six reports, in publishing order.
SELECT 'product_sales_report' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({{product_sales_report}}) AS r
UNION ALL SELECT 'customer_sales_report', CAST(count(*) AS BIGINT) FROM ({{customer_sales_report}}) AS r
UNION ALL SELECT 'time_sales_report', CAST(count(*) AS BIGINT) FROM ({{time_sales_report}}) AS r
UNION ALL SELECT 'store_sales_report', CAST(count(*) AS BIGINT) FROM ({{store_sales_report}}) AS r
UNION ALL SELECT 'supplier_sales_report', CAST(count(*) AS BIGINT) FROM ({{supplier_sales_report}}) AS r
UNION ALL SELECT 'product_quality_report', CAST(count(*) AS BIGINT) FROM ({{product_quality_report}}) AS r
