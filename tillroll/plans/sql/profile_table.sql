SELECT 'categories' AS table_name, 'nulls' AS check_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL)::BIGINT AS violations FROM std_categories
UNION ALL SELECT 'categories' AS table_name, 'nulls' AS check_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL)::BIGINT AS violations FROM std_categories
UNION ALL SELECT 'categories', 'duplicate_rows', NULL, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_categories)))::BIGINT FROM std_categories
UNION ALL SELECT 'categories', 'duplicate_pks', 'category_id', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT category_id FROM std_categories)))::BIGINT FROM std_categories
UNION ALL SELECT 'products' AS table_name, 'nulls' AS check_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS violations FROM std_products
UNION ALL SELECT 'products' AS table_name, 'nulls' AS check_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL)::BIGINT AS violations FROM std_products
UNION ALL SELECT 'products' AS table_name, 'nulls' AS check_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL)::BIGINT AS violations FROM std_products
UNION ALL SELECT 'products' AS table_name, 'nulls' AS check_name, 'launch_date' AS column_name, count(*) FILTER (WHERE launch_date IS NULL)::BIGINT AS violations FROM std_products
UNION ALL SELECT 'products' AS table_name, 'nulls' AS check_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL)::BIGINT AS violations FROM std_products
UNION ALL SELECT 'products', 'duplicate_rows', NULL, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_products)))::BIGINT FROM std_products
UNION ALL SELECT 'products', 'duplicate_pks', 'product_id', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM std_products)))::BIGINT FROM std_products
UNION ALL SELECT 'products', 'invalid_fk', 'category_id', count(*) FILTER (WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM std_categories WHERE category_id IS NOT NULL))::BIGINT FROM std_products
UNION ALL SELECT 'stores' AS table_name, 'nulls' AS check_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL)::BIGINT AS violations FROM std_stores
UNION ALL SELECT 'stores' AS table_name, 'nulls' AS check_name, 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL)::BIGINT AS violations FROM std_stores
UNION ALL SELECT 'stores' AS table_name, 'nulls' AS check_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS violations FROM std_stores
UNION ALL SELECT 'stores' AS table_name, 'nulls' AS check_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL)::BIGINT AS violations FROM std_stores
UNION ALL SELECT 'stores', 'duplicate_rows', NULL, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_stores)))::BIGINT FROM std_stores
UNION ALL SELECT 'stores', 'duplicate_pks', 'store_id', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id FROM std_stores)))::BIGINT FROM std_stores
UNION ALL SELECT 'sales' AS table_name, 'nulls' AS check_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL)::BIGINT AS violations FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'nulls' AS check_name, 'sale_date' AS column_name, count(*) FILTER (WHERE sale_date IS NULL)::BIGINT AS violations FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'nulls' AS check_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL)::BIGINT AS violations FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'nulls' AS check_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS violations FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'nulls' AS check_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS violations FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'nulls' AS check_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL)::BIGINT AS violations FROM std_sales
UNION ALL SELECT 'sales', 'duplicate_rows', NULL, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_sales)))::BIGINT FROM std_sales
UNION ALL SELECT 'sales', 'duplicate_pks', 'sale_id', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT sale_id FROM std_sales)))::BIGINT FROM std_sales
UNION ALL SELECT 'sales', 'invalid_fk', 'store_id', count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM std_stores WHERE store_id IS NOT NULL))::BIGINT FROM std_sales
UNION ALL SELECT 'sales', 'invalid_fk', 'product_id', count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM std_products WHERE product_id IS NOT NULL))::BIGINT FROM std_sales
UNION ALL SELECT 'warranty' AS table_name, 'nulls' AS check_name, 'claim_id' AS column_name, count(*) FILTER (WHERE claim_id IS NULL)::BIGINT AS violations FROM std_claims
UNION ALL SELECT 'warranty' AS table_name, 'nulls' AS check_name, 'claim_date' AS column_name, count(*) FILTER (WHERE claim_date IS NULL)::BIGINT AS violations FROM std_claims
UNION ALL SELECT 'warranty' AS table_name, 'nulls' AS check_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL)::BIGINT AS violations FROM std_claims
UNION ALL SELECT 'warranty' AS table_name, 'nulls' AS check_name, 'repair_status' AS column_name, count(*) FILTER (WHERE repair_status IS NULL)::BIGINT AS violations FROM std_claims
UNION ALL SELECT 'warranty' AS table_name, 'nulls' AS check_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL)::BIGINT AS violations FROM std_claims
UNION ALL SELECT 'warranty', 'duplicate_rows', NULL, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_claims)))::BIGINT FROM std_claims
UNION ALL SELECT 'warranty', 'duplicate_pks', 'claim_id', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT claim_id FROM std_claims)))::BIGINT FROM std_claims
UNION ALL SELECT 'warranty', 'invalid_fk', 'sale_id', count(*) FILTER (WHERE sale_id IS NULL OR sale_id NOT IN (SELECT sale_id FROM std_sales WHERE sale_id IS NOT NULL))::BIGINT FROM std_claims
