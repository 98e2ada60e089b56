SELECT product_id, units_sold, units_returned, units_returned::DOUBLE / nullif(units_sold, 0) AS return_rate
FROM (SELECT product_id,
             COALESCE(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS units_sold,
             COALESCE(-sum(CASE WHEN quantity < 0 THEN quantity END), 0)::BIGINT AS units_returned
      FROM gold_sales GROUP BY product_id)
