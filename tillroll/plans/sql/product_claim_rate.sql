SELECT l.product_id, l.sale_lines, COALESCE(c.n, 0)::BIGINT AS claims,
       ((2000 * COALESCE(c.n, 0) + l.sale_lines) // (2 * l.sale_lines)) / 10.0 AS claim_pct
FROM (SELECT product_id, count(*)::BIGINT AS sale_lines FROM gold_sales GROUP BY product_id) l
LEFT JOIN (SELECT product_id, count(*) AS n FROM gold_warranty GROUP BY product_id) c ON l.product_id = c.product_id
