-- The five products that most buyers of each product also bought.
WITH sales AS ({{sales_enriched}}),
p AS (SELECT DISTINCT customer_id, product_id FROM sales),
n AS (SELECT product_id, count(*) AS buyers FROM p GROUP BY product_id),
c AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS common
      FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
      GROUP BY 1, 2 HAVING count(*) >= 2),
r AS (SELECT c.*, x.buyers, y.buyers AS others,
             row_number() OVER (PARTITION BY c.product_id ORDER BY common DESC, y.buyers, c.companion_id) AS place
      FROM c JOIN n x ON x.product_id = c.product_id JOIN n y ON y.product_id = c.companion_id)
SELECT product_id, CAST(place AS INTEGER) AS companion_rank, companion_id, common AS common_customers,
       common / buyers AS buyer_share,
       common / buyers / (others / (SELECT count(DISTINCT customer_id) FROM p)) AS lift
FROM r WHERE place <= 5
