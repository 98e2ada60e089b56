SELECT p.category_id, date_trunc('month', s.sale_date)::DATE AS month, count(*)::BIGINT AS lines,
       sum(s.quantity)::BIGINT AS units, sum(s.total_revenue::DECIMAL(22, 4))::DOUBLE AS revenue
FROM gold_sales s JOIN gold_products p ON s.product_id = p.product_id
WHERE s.sale_date IS NOT NULL
GROUP BY p.category_id, date_trunc('month', s.sale_date)
