SELECT c.category_id, c.sale_lines, c.claim_rows, COALESCE(d.claims, 0)::BIGINT AS claims, c.early_failures,
       ((2000 * c.claim_rows + c.sale_lines) // (2 * c.sale_lines)) / 10.0 AS claim_pct
FROM (SELECT p.category_id, sum(l.n)::BIGINT AS sale_lines, COALESCE(sum(w.n), 0)::BIGINT AS claim_rows,
             COALESCE(sum(w.early), 0)::BIGINT AS early_failures
      FROM (SELECT product_id, count(*) AS n FROM gold_sales GROUP BY product_id) l
      JOIN gold_products p ON l.product_id = p.product_id
      LEFT JOIN (SELECT product_id, count(*) AS n, sum(is_early_failure) AS early FROM gold_warranty GROUP BY product_id) w
        ON l.product_id = w.product_id
      GROUP BY p.category_id) c
LEFT JOIN (SELECT p.category_id, count(DISTINCT w.claim_id) AS claims
           FROM gold_warranty w JOIN gold_products p ON w.product_id = p.product_id GROUP BY p.category_id) d
  ON c.category_id = d.category_id
