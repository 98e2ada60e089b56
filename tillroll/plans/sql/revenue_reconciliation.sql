SELECT 'gold_sales' AS source, sum(total_revenue::DECIMAL(22, 4))::DOUBLE AS total_revenue FROM gold_sales
UNION ALL SELECT 'gold_stores', sum(total_store_revenue::DECIMAL(38, 4))::DOUBLE FROM gold_stores
UNION ALL SELECT 'category_revenue', sum(s.total_revenue::DECIMAL(22, 4))::DOUBLE
          FROM gold_sales s JOIN gold_products p ON s.product_id = p.product_id
          JOIN silver_category c ON p.category_id = c.category_id
UNION ALL SELECT 'product_age_performance', sum(s.total_revenue::DECIMAL(22, 4))::DOUBLE
          FROM gold_sales s JOIN gold_products p ON s.product_id = p.product_id
UNION ALL SELECT 'daily_revenue', sum(rev)::DOUBLE FROM (SELECT sale_date, sum(total_revenue::DECIMAL(22, 4)) AS rev
      FROM gold_sales WHERE sale_date IS NOT NULL GROUP BY sale_date)
UNION ALL SELECT 'undated_lines', sum(total_revenue::DECIMAL(22, 4))::DOUBLE FROM gold_sales WHERE sale_date IS NULL
