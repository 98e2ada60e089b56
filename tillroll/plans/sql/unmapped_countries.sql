SELECT country, count(*)::BIGINT AS stores FROM stores_region WHERE store_region IS NULL
GROUP BY country ORDER BY stores DESC
