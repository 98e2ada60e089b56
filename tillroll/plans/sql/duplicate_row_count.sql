SELECT 'categories' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_categories)))::BIGINT AS duplicate_rows FROM std_categories
UNION ALL SELECT 'products' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_products)))::BIGINT AS duplicate_rows FROM std_products
UNION ALL SELECT 'stores' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_stores)))::BIGINT AS duplicate_rows FROM std_stores
UNION ALL SELECT 'sales' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_sales)))::BIGINT AS duplicate_rows FROM std_sales
UNION ALL SELECT 'warranty' AS table_name, count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM std_claims)))::BIGINT AS duplicate_rows FROM std_claims
