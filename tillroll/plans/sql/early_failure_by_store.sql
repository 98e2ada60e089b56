SELECT s.store_id, count(*)::BIGINT AS claim_rows, sum(w.is_early_failure)::BIGINT AS early_failures,
       sum(w.is_early_failure)::DOUBLE / count(*) AS early_failure_share
FROM gold_warranty w JOIN gold_sales s ON w.sale_id = s.sale_id AND w.product_id = s.product_id
GROUP BY s.store_id
