SELECT product_id, product_name, category_id, launch_date, price,
       CASE WHEN rn > 1 THEN 'duplicate' WHEN product_id IS NULL THEN 'null_key' ELSE 'orphan_category' END
           AS reject_reason
FROM products_ranked
WHERE rn > 1 OR product_id IS NULL OR category_id IS NULL
   OR category_id NOT IN (SELECT category_id FROM silver_category)
