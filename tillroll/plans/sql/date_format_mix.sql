SELECT 'products' AS table_name, 'launch_date' AS column_name,
       count(*) FILTER (WHERE cls = 'iso')::BIGINT AS iso, count(*) FILTER (WHERE cls = 'day_first')::BIGINT AS day_first,
       count(*) FILTER (WHERE cls = 'unparsable')::BIGINT AS unparsable, count(*) FILTER (WHERE cls = 'missing')::BIGINT AS missing
FROM (SELECT CASE WHEN launch_date IS NULL THEN 'missing'
            WHEN regexp_matches(launch_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(launch_date, '%Y-%m-%d') IS NOT NULL THEN 'iso'
            WHEN regexp_matches(launch_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') AND try_strptime(launch_date, '%d-%m-%Y') IS NOT NULL THEN 'day_first'
            ELSE 'unparsable' END AS cls FROM products)
UNION ALL SELECT 'sale_txns' AS table_name, 'sale_date' AS column_name,
       count(*) FILTER (WHERE cls = 'iso')::BIGINT AS iso, count(*) FILTER (WHERE cls = 'day_first')::BIGINT AS day_first,
       count(*) FILTER (WHERE cls = 'unparsable')::BIGINT AS unparsable, count(*) FILTER (WHERE cls = 'missing')::BIGINT AS missing
FROM (SELECT CASE WHEN sale_date IS NULL THEN 'missing'
            WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL THEN 'iso'
            WHEN regexp_matches(sale_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') AND try_strptime(sale_date, '%d-%m-%Y') IS NOT NULL THEN 'day_first'
            ELSE 'unparsable' END AS cls FROM sale_txns)
UNION ALL SELECT 'warranty_claims' AS table_name, 'claim_date' AS column_name,
       count(*) FILTER (WHERE cls = 'iso')::BIGINT AS iso, count(*) FILTER (WHERE cls = 'day_first')::BIGINT AS day_first,
       count(*) FILTER (WHERE cls = 'unparsable')::BIGINT AS unparsable, count(*) FILTER (WHERE cls = 'missing')::BIGINT AS missing
FROM (SELECT CASE WHEN claim_date IS NULL THEN 'missing'
            WHEN regexp_matches(claim_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(claim_date, '%Y-%m-%d') IS NOT NULL THEN 'iso'
            WHEN regexp_matches(claim_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') AND try_strptime(claim_date, '%d-%m-%Y') IS NOT NULL THEN 'day_first'
            ELSE 'unparsable' END AS cls FROM warranty_claims)
