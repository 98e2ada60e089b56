, versions AS (
    SELECT claim_id, loaded_at, claim_date, sale_id, COALESCE(repair_status, 'unknown') AS repair_status
    FROM (SELECT *, row_number() OVER (PARTITION BY claim_id, loaded_at
                                       ORDER BY claim_date NULLS LAST, sale_id NULLS LAST, repair_status NULLS LAST) AS rn
          FROM std_claims WHERE sale_id IS NOT NULL AND claim_id IN (SELECT claim_id FROM silver_warranty))
    WHERE rn = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at) AS n FROM versions
), starts AS (
    SELECT v.* FROM numbered v LEFT JOIN numbered b ON b.claim_id = v.claim_id AND b.n = v.n - 1
    WHERE b.claim_id IS NULL OR b.claim_date IS DISTINCT FROM v.claim_date OR b.sale_id <> v.sale_id OR b.repair_status <> v.repair_status
)
SELECT s.claim_id, s.loaded_at AS valid_from, min(t.loaded_at) AS valid_to, s.claim_date, s.sale_id, s.repair_status,
       (min(t.loaded_at) IS NULL)::INTEGER AS is_current
FROM starts s LEFT JOIN starts t ON t.claim_id = s.claim_id AND t.loaded_at > s.loaded_at
GROUP BY s.claim_id, s.loaded_at, s.claim_date, s.sale_id, s.repair_status
