-- Customers and revenue of each starting month in the months after it.
WITH sales AS ({{sales_enriched}}),
f AS (SELECT customer_id, date_trunc('month', min(sale_date)) AS start FROM sales GROUP BY customer_id),
m AS (SELECT start, date_diff('month', start, date_trunc('month', sale_date)) AS since, count(DISTINCT customer_id) AS active,
             sum(coalesce(sale_total_price, 0)) AS revenue
      FROM sales JOIN f USING (customer_id) GROUP BY 1, 2),
s AS (SELECT *, (SELECT count(*) FROM f WHERE f.start = m.start) AS size, sum(revenue) OVER (PARTITION BY start ORDER BY since) AS so_far FROM m)
SELECT strftime(start, '%Y-%m') AS cohort_month, CAST(since AS INTEGER) AS months_since, size AS cohort_size, active AS active_customers,
       CAST((20000 * active + size) // (2 * size) AS DECIMAL(18,0)) / 100 AS retention_percent, revenue,
       CAST((2 * CAST(so_far * 100 AS BIGINT) + size) // (2 * size) AS DECIMAL(18,0)) / 100 AS revenue_per_customer
FROM s
