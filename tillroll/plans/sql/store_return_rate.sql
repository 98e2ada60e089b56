SELECT store_id, units_sold, units_returned, return_lines, units_returned::DOUBLE / nullif(units_sold, 0) AS return_rate
FROM (SELECT store_id,
             COALESCE(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS units_sold,
             COALESCE(-sum(CASE WHEN quantity < 0 THEN quantity END), 0)::BIGINT AS units_returned,
             count(*) FILTER (WHERE quantity < 0)::BIGINT AS return_lines
      FROM gold_sales GROUP BY store_id)
