SELECT 'categories' AS table_name, 'category_id' AS key_column, count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT category_id FROM std_categories))::BIGINT AS distinct_keys, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT category_id FROM std_categories)))::BIGINT AS duplicate_keys FROM std_categories
UNION ALL SELECT 'products' AS table_name, 'product_id' AS key_column, count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM std_products))::BIGINT AS distinct_keys, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM std_products)))::BIGINT AS duplicate_keys FROM std_products
UNION ALL SELECT 'stores' AS table_name, 'store_id' AS key_column, count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT store_id FROM std_stores))::BIGINT AS distinct_keys, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id FROM std_stores)))::BIGINT AS duplicate_keys FROM std_stores
UNION ALL SELECT 'sales' AS table_name, 'sale_id' AS key_column, count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT sale_id FROM std_sales))::BIGINT AS distinct_keys, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT sale_id FROM std_sales)))::BIGINT AS duplicate_keys FROM std_sales
UNION ALL SELECT 'warranty' AS table_name, 'claim_id' AS key_column, count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT claim_id FROM std_claims))::BIGINT AS distinct_keys, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT claim_id FROM std_claims)))::BIGINT AS duplicate_keys FROM std_claims
