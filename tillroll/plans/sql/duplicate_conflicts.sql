SELECT 'categories' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
       count(*) FILTER (WHERE versions > 1)::BIGINT AS conflicting_keys
FROM (SELECT category_id, sum(c) AS n, count(*) AS versions FROM (SELECT category_id, category_name, count(*) AS c FROM std_categories GROUP BY ALL) GROUP BY ALL)
UNION ALL SELECT 'products' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
       count(*) FILTER (WHERE versions > 1)::BIGINT AS conflicting_keys
FROM (SELECT product_id, sum(c) AS n, count(*) AS versions FROM (SELECT product_id, product_name, category_id, launch_date, price, count(*) AS c FROM std_products GROUP BY ALL) GROUP BY ALL)
UNION ALL SELECT 'stores' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
       count(*) FILTER (WHERE versions > 1)::BIGINT AS conflicting_keys
FROM (SELECT store_id, sum(c) AS n, count(*) AS versions FROM (SELECT store_id, store_name, city, country, count(*) AS c FROM std_stores GROUP BY ALL) GROUP BY ALL)
UNION ALL SELECT 'sales' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
       count(*) FILTER (WHERE versions > 1)::BIGINT AS conflicting_keys
FROM (SELECT sale_id, product_id, sum(c) AS n, count(*) AS versions FROM (SELECT sale_id, product_id, sale_date, store_id, quantity, count(*) AS c FROM std_sales GROUP BY ALL) GROUP BY ALL)
UNION ALL SELECT 'warranty' AS table_name, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
       count(*) FILTER (WHERE versions > 1)::BIGINT AS conflicting_keys
FROM (SELECT claim_id, sum(c) AS n, count(*) AS versions FROM (SELECT claim_id, claim_date, sale_id, repair_status, count(*) AS c FROM std_claims GROUP BY ALL) GROUP BY ALL)
