SELECT u.product_id, u.units_sold, c.early_failures, c.avg_days_to_claim,
       c.early_failures::DOUBLE / nullif(u.units_sold, 0) AS early_failure_rate
FROM (SELECT product_id, sum(quantity)::BIGINT AS units_sold FROM gold_sales GROUP BY product_id) u
JOIN (SELECT product_id, sum(is_early_failure)::BIGINT AS early_failures, avg(days_to_claim) AS avg_days_to_claim
      FROM gold_warranty GROUP BY product_id) c ON u.product_id = c.product_id
ORDER BY early_failure_rate DESC NULLS LAST
