-- One row per sale: the fact inner-joined to all seven dimensions on their ids.
SELECT f.sale_id, d.full_date AS sale_date, d.year_number AS sale_year,
       d.month_number AS sale_month, d.month_name AS sale_month_name,
       f.sale_quantity, f.sale_total_price,
       f.customer_id, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
       c.email AS customer_email, c.country AS customer_country,
       f.seller_id, se.email AS seller_email,
       f.store_id, st.store_name, st.city AS store_city, st.country AS store_country,
       f.supplier_id, su.supplier_name, su.country AS supplier_country,
       f.product_id, p.product_name, p.product_category, p.pet_category, p.product_price,
       p.product_rating, p.product_reviews, pe.pet_type, pe.pet_breed
FROM fact_sale f
JOIN dim_date d ON f.sale_date_id = d.date_id
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_seller se ON f.seller_id = se.seller_id
JOIN dim_store st ON f.store_id = st.store_id
JOIN dim_supplier su ON f.supplier_id = su.supplier_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_pet pe ON f.pet_id = pe.pet_id
