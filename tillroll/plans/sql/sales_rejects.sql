SELECT sale_id, sale_date, store_id, product_id, quantity, loaded_at, 'null_key' AS reject_reason
FROM std_sales WHERE sale_id IS NULL OR product_id IS NULL OR store_id IS NULL
UNION ALL
SELECT sale_id, sale_date, store_id, product_id, quantity, loaded_at,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN product_id NOT IN (SELECT product_id FROM silver_products) THEN 'orphan_product'
            ELSE 'orphan_store' END
FROM sales_keyed
WHERE rn > 1 OR product_id NOT IN (SELECT product_id FROM silver_products)
   OR store_id NOT IN (SELECT store_id FROM silver_stores)
