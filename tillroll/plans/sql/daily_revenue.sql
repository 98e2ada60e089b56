SELECT sale_date, sum(total_revenue::DECIMAL(22, 4))::DOUBLE AS daily_revenue
FROM gold_sales WHERE sale_date IS NOT NULL GROUP BY sale_date ORDER BY sale_date
