SELECT 'bronze' AS layer, 'category' AS table_name, count(*)::BIGINT AS row_count FROM categories
UNION ALL SELECT 'bronze', 'products', count(*) FROM products
UNION ALL SELECT 'bronze', 'stores', count(*) FROM stores
UNION ALL SELECT 'bronze', 'sales', count(*) FROM sale_txns
UNION ALL SELECT 'bronze', 'warranty', count(*) FROM warranty_claims
UNION ALL SELECT 'silver', 'category', count(*) FROM silver_category
UNION ALL SELECT 'silver', 'products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'stores', count(*) FROM silver_stores
UNION ALL SELECT 'silver', 'sales', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'warranty', count(*) FROM silver_warranty
UNION ALL SELECT 'gold', 'category', count(*) FROM silver_category
UNION ALL SELECT 'gold', 'products', count(*) FROM gold_products
UNION ALL SELECT 'gold', 'stores', count(*) FROM gold_stores
UNION ALL SELECT 'gold', 'sales', count(*) FROM gold_sales
UNION ALL SELECT 'gold', 'warranty', count(*) FROM gold_warranty
