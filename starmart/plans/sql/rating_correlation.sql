-- Pearson correlation of rating with quantity and with revenue over all sale rows.
WITH sales AS ({{sales_enriched}})
SELECT CAST(round(CASE WHEN regr_sxx(sale_quantity, product_rating) * regr_syy(sale_quantity, product_rating) > 0
                       THEN regr_sxy(sale_quantity, product_rating)
                            / sqrt(regr_sxx(sale_quantity, product_rating) * regr_syy(sale_quantity, product_rating)) END, 6) AS DOUBLE)
         AS rating_quantity_correlation,
       CAST(round(CASE WHEN regr_sxx(sale_total_price, product_rating) * regr_syy(sale_total_price, product_rating) > 0
                       THEN regr_sxy(sale_total_price, product_rating)
                            / sqrt(regr_sxx(sale_total_price, product_rating) * regr_syy(sale_total_price, product_rating)) END, 6) AS DOUBLE)
         AS rating_revenue_correlation,
       CAST(count(*) AS BIGINT) AS sale_rows
FROM sales
