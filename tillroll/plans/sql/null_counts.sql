SELECT 'categories' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL)::BIGINT AS null_count FROM std_categories
UNION ALL SELECT 'categories' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE category_name IS NULL)::BIGINT AS null_count FROM std_categories
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_count FROM std_products
UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL)::BIGINT AS null_count FROM std_products
UNION ALL SELECT 'products' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL)::BIGINT AS null_count FROM std_products
UNION ALL SELECT 'products' AS table_name, 'launch_date' AS column_name, count(*) FILTER (WHERE launch_date IS NULL)::BIGINT AS null_count FROM std_products
UNION ALL SELECT 'products' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL)::BIGINT AS null_count FROM std_products
UNION ALL SELECT 'stores' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL)::BIGINT AS null_count FROM std_stores
UNION ALL SELECT 'stores' AS table_name, 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL)::BIGINT AS null_count FROM std_stores
UNION ALL SELECT 'stores' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS null_count FROM std_stores
UNION ALL SELECT 'stores' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL)::BIGINT AS null_count FROM std_stores
UNION ALL SELECT 'sales' AS table_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL)::BIGINT AS null_count FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'sale_date' AS column_name, count(*) FILTER (WHERE sale_date IS NULL)::BIGINT AS null_count FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL)::BIGINT AS null_count FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_count FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS null_count FROM std_sales
UNION ALL SELECT 'sales' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL)::BIGINT AS null_count FROM std_sales
UNION ALL SELECT 'warranty' AS table_name, 'claim_id' AS column_name, count(*) FILTER (WHERE claim_id IS NULL)::BIGINT AS null_count FROM std_claims
UNION ALL SELECT 'warranty' AS table_name, 'claim_date' AS column_name, count(*) FILTER (WHERE claim_date IS NULL)::BIGINT AS null_count FROM std_claims
UNION ALL SELECT 'warranty' AS table_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL)::BIGINT AS null_count FROM std_claims
UNION ALL SELECT 'warranty' AS table_name, 'repair_status' AS column_name, count(*) FILTER (WHERE repair_status IS NULL)::BIGINT AS null_count FROM std_claims
UNION ALL SELECT 'warranty' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL)::BIGINT AS null_count FROM std_claims
