, watched AS (
    SELECT p.category_id, c.day, COALESCE(c.day, date_diff('day', s.sale_date, (SELECT max(claim_date) FROM gold_warranty))) AS days
    FROM gold_sales s JOIN gold_products p ON s.product_id = p.product_id
    LEFT JOIN (SELECT sale_id, product_id, min(days_to_claim) AS day FROM gold_warranty WHERE days_to_claim >= 0 GROUP BY 1, 2) c
      ON c.sale_id = s.sale_id AND c.product_id = s.product_id
    WHERE s.quantity > 0 AND s.sale_date <= (SELECT max(claim_date) FROM gold_warranty)
), steps AS (
    SELECT e.category_id, e.day AS days, (SELECT count(*) FROM watched w WHERE w.category_id = e.category_id AND w.days >= e.day) AS at_risk,
           e.claimed
    FROM (SELECT category_id, day, count(*) AS claimed FROM watched WHERE day IS NOT NULL GROUP BY 1, 2) e
)
SELECT category_id, days::INTEGER AS days, at_risk, claimed,
       1 - (SELECT product(1 - t.claimed / t.at_risk) FROM steps t WHERE t.category_id = s.category_id AND t.days <= s.days) AS share_claimed
FROM steps s
