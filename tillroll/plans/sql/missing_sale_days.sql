SELECT d::DATE AS sale_date, CAST(gap_days AS INTEGER) AS gap_days
FROM (SELECT sale_date, lead(sale_date) OVER (ORDER BY sale_date) AS nxt,
             date_diff('day', sale_date, lead(sale_date) OVER (ORDER BY sale_date)) - 1 AS gap_days
      FROM (SELECT sale_date, sum(total_revenue::DECIMAL(22, 4)) AS rev
      FROM gold_sales WHERE sale_date IS NOT NULL GROUP BY sale_date)) g,
     generate_series(g.sale_date + INTERVAL 1 DAY, g.nxt - INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
WHERE g.gap_days > 0
ORDER BY sale_date
