SELECT 'products' AS child_table, 'category_id' AS child_column, 'categories' AS parent_table, 'category_id' AS parent_column, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM std_categories WHERE category_id IS NOT NULL))::BIGINT AS orphans FROM std_products
UNION ALL SELECT 'sales' AS child_table, 'store_id' AS child_column, 'stores' AS parent_table, 'store_id' AS parent_column, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM std_stores WHERE store_id IS NOT NULL))::BIGINT AS orphans FROM std_sales
UNION ALL SELECT 'sales' AS child_table, 'product_id' AS child_column, 'products' AS parent_table, 'product_id' AS parent_column, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM std_products WHERE product_id IS NOT NULL))::BIGINT AS orphans FROM std_sales
UNION ALL SELECT 'warranty' AS child_table, 'sale_id' AS child_column, 'sales' AS parent_table, 'sale_id' AS parent_column, count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE sale_id IS NULL OR sale_id NOT IN (SELECT sale_id FROM std_sales WHERE sale_id IS NOT NULL))::BIGINT AS orphans FROM std_claims
