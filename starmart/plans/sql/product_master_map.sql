-- Each product's article, and whether it is the variant sold last.
WITH p AS (SELECT *, min(product_id) OVER w AS master_id, count(*) OVER w AS variants,
                  row_number() OVER (PARTITION BY product_name, product_category, pet_category, supplier_email, product_weight, product_color,
                    product_size, product_brand, product_material, product_description, release_date, expiry_date
                    ORDER BY (SELECT max(sale_date_id) FROM fact_sale f WHERE f.product_id = d.product_id) DESC NULLS LAST, product_id DESC) AS place
           FROM dim_product d
           WINDOW w AS (PARTITION BY product_name, product_category, pet_category, supplier_email, product_weight, product_color, product_size,
                        product_brand, product_material, product_description, release_date, expiry_date))
SELECT product_id, master_id, variants, place = 1 AS is_current FROM p
