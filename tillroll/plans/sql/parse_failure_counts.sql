SELECT 'products' AS table_name, 'launch_date' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE r IS NULL)::BIGINT AS raw_nulls,
       count(*) FILTER (WHERE r IS NOT NULL AND s IS NULL)::BIGINT AS unparsable,
       count(*) FILTER (WHERE s IS NOT NULL)::BIGINT AS parsed
FROM (SELECT launch_date AS r, COALESCE(CASE WHEN regexp_matches(launch_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(launch_date, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_matches(launch_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN try_strptime(launch_date, '%d-%m-%Y')::DATE END) AS s FROM products)
UNION ALL SELECT 'products' AS table_name, 'price' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE r IS NULL)::BIGINT AS raw_nulls,
       count(*) FILTER (WHERE r IS NOT NULL AND s IS NULL)::BIGINT AS unparsable,
       count(*) FILTER (WHERE s IS NOT NULL)::BIGINT AS parsed
FROM (SELECT price AS r, (CASE WHEN regexp_matches(price, '^[^0-9]*-') THEN -1 ELSE 1 END * TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(38, 18))) AS s FROM products)
UNION ALL SELECT 'sale_txns' AS table_name, 'sale_date' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE r IS NULL)::BIGINT AS raw_nulls,
       count(*) FILTER (WHERE r IS NOT NULL AND s IS NULL)::BIGINT AS unparsable,
       count(*) FILTER (WHERE s IS NOT NULL)::BIGINT AS parsed
FROM (SELECT sale_date AS r, COALESCE(CASE WHEN regexp_matches(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_matches(sale_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN try_strptime(sale_date, '%d-%m-%Y')::DATE END) AS s FROM sale_txns)
UNION ALL SELECT 'sale_txns' AS table_name, 'quantity' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE r IS NULL)::BIGINT AS raw_nulls,
       count(*) FILTER (WHERE r IS NOT NULL AND s IS NULL)::BIGINT AS unparsable,
       count(*) FILTER (WHERE s IS NOT NULL)::BIGINT AS parsed
FROM (SELECT quantity AS r, TRY_CAST(trunc((CASE WHEN regexp_matches(quantity, '^[^0-9]*-') THEN -1 ELSE 1 END * TRY_CAST(regexp_replace(quantity, '[^0-9.]', '', 'g') AS DECIMAL(38, 18)))) AS INTEGER) AS s FROM sale_txns)
UNION ALL SELECT 'warranty_claims' AS table_name, 'claim_date' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE r IS NULL)::BIGINT AS raw_nulls,
       count(*) FILTER (WHERE r IS NOT NULL AND s IS NULL)::BIGINT AS unparsable,
       count(*) FILTER (WHERE s IS NOT NULL)::BIGINT AS parsed
FROM (SELECT claim_date AS r, COALESCE(CASE WHEN regexp_matches(claim_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(claim_date, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_matches(claim_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN try_strptime(claim_date, '%d-%m-%Y')::DATE END) AS s FROM warranty_claims)
