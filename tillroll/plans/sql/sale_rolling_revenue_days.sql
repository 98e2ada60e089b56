SELECT s.sale_id, s.product_id, s.sale_date, s.total_revenue, d.trailing_7_day_revenue
FROM gold_sales s
JOIN (SELECT sale_date,
             (sum(rev) OVER (ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))::DOUBLE
                 AS trailing_7_day_revenue
      FROM (SELECT sale_date, sum(total_revenue::DECIMAL(22, 4)) AS rev
      FROM gold_sales WHERE sale_date IS NOT NULL GROUP BY sale_date)) d ON s.sale_date = d.sale_date
