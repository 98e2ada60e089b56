SELECT p.category_id, s.rev_bucket, count(*)::BIGINT AS lines,
       sum(s.total_revenue::DECIMAL(22, 4))::DOUBLE AS revenue
FROM gold_sales s JOIN gold_products p ON s.product_id = p.product_id
GROUP BY p.category_id, s.rev_bucket
