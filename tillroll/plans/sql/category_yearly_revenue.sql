SELECT y.category_id, y.year, y.rev::DOUBLE AS revenue, p.rev::DOUBLE AS prior_year_revenue,
       CASE WHEN p.rev <> 0 THEN y.rev::DOUBLE / p.rev::DOUBLE - 1 END AS growth
FROM (SELECT pr.category_id, CAST(year(s.sale_date) AS INTEGER) AS year, sum(s.total_revenue::DECIMAL(22, 4)) AS rev
      FROM gold_sales s JOIN gold_products pr ON s.product_id = pr.product_id
      WHERE s.sale_date IS NOT NULL GROUP BY 1, 2) y
LEFT JOIN (SELECT pr.category_id, CAST(year(s.sale_date) AS INTEGER) AS year, sum(s.total_revenue::DECIMAL(22, 4)) AS rev
      FROM gold_sales s JOIN gold_products pr ON s.product_id = pr.product_id
      WHERE s.sale_date IS NOT NULL GROUP BY 1, 2) p
  ON y.category_id = p.category_id AND y.year = p.year + 1
