SELECT p.category_id, w.repair_status, count(DISTINCT w.claim_id)::BIGINT AS claims,
       count(*)::BIGINT AS claim_rows, sum(w.is_early_failure)::BIGINT AS early_failures
FROM gold_warranty w JOIN gold_products p ON w.product_id = p.product_id
GROUP BY p.category_id, w.repair_status
