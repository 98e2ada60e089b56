SELECT days_to_claim, count(*)::BIGINT AS claim_rows, count(DISTINCT claim_id)::BIGINT AS claims,
       sum(is_early_failure)::BIGINT AS early_failures
FROM gold_warranty GROUP BY days_to_claim
