SELECT 'categories' AS table_name, count(*)::BIGINT AS row_count FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'sale_txns', count(*) FROM sale_txns
UNION ALL SELECT 'warranty_claims', count(*) FROM warranty_claims
