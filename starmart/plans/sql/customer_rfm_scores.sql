-- Scores from 1 to 5 by the share of customers who are strictly worse.
WITH sales AS ({{sales_enriched}}),
c AS (SELECT customer_id, max(sale_date) AS last_sale_date, count(*) AS orders_count, coalesce(sum(sale_total_price), 0) AS total_spent
      FROM sales GROUP BY customer_id)
SELECT customer_id, last_sale_date, orders_count, CAST(total_spent AS DECIMAL(22,2)) AS total_spent,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_sale_date) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders_count) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY total_spent) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
