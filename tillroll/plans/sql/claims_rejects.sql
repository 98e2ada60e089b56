SELECT claim_id, claim_date, sale_id, repair_status, loaded_at, 'null_key' AS reject_reason
FROM std_claims WHERE claim_id IS NULL OR sale_id IS NULL
UNION ALL
SELECT claim_id, claim_date, sale_id, repair_status, loaded_at,
       CASE WHEN rn > 1 THEN 'duplicate' ELSE 'orphan_sale' END
FROM claims_keyed
WHERE rn > 1 OR sale_id NOT IN (SELECT sale_id FROM silver_sales)
