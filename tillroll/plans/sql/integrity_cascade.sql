SELECT 1 AS step, 'products.category_id' AS relationship, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM silver_category))::BIGINT AS rows_dropped,
       count(*) FILTER (WHERE category_id IN (SELECT category_id FROM silver_category))::BIGINT AS rows_out
FROM products_pre
UNION ALL
SELECT 2, 'sales.product_id', count(*),
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM silver_products)),
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM silver_products))
FROM sales_pre
UNION ALL
SELECT 3, 'sales.store_id', count(*),
       count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM silver_stores)),
       count(*) FILTER (WHERE store_id IN (SELECT store_id FROM silver_stores))
FROM sales_pre WHERE product_id IN (SELECT product_id FROM silver_products)
UNION ALL
SELECT 4, 'warranty.sale_id', count(*),
       count(*) FILTER (WHERE sale_id NOT IN (SELECT sale_id FROM silver_sales)),
       count(*) FILTER (WHERE sale_id IN (SELECT sale_id FROM silver_sales))
FROM claims_pre
