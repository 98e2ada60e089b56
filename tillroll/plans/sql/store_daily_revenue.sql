SELECT store_id, sale_date, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       sum(total_revenue::DECIMAL(22, 4))::DOUBLE AS revenue
FROM gold_sales WHERE sale_date IS NOT NULL GROUP BY store_id, sale_date
