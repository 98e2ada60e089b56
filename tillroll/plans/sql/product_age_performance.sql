SELECT p.product_age_yrs,
       sum(s.total_revenue::DECIMAL(22, 4))::DOUBLE AS total_revenue,
       sum(s.quantity)::BIGINT AS units_sold,
       count(DISTINCT s.product_id)::BIGINT AS num_products
FROM gold_sales s JOIN gold_products p ON s.product_id = p.product_id
GROUP BY p.product_age_yrs
ORDER BY p.product_age_yrs NULLS FIRST
