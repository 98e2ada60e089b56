SELECT sale_date, daily_revenue, rolling_7_day_revenue FROM (
    SELECT sale_date, rev::DOUBLE AS daily_revenue,
           (sum(rev) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::DOUBLE AS rolling_7_day_revenue
    FROM (SELECT sale_date, sum(total_revenue::DECIMAL(22, 4)) AS rev
      FROM gold_sales WHERE sale_date IS NOT NULL GROUP BY sale_date))
WHERE sale_date >= DATE '2023-01-01' AND sale_date < DATE '2024-01-01'
ORDER BY sale_date
