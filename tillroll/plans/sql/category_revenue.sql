SELECT c.category_id, c.category_name,
       sum(s.total_revenue::DECIMAL(22, 4))::DOUBLE AS total_revenue,
       avg(s.total_revenue::DECIMAL(22, 4))::DOUBLE AS avg_txn_revenue,
       stddev_samp(s.total_revenue) AS revenue_volatility
FROM gold_sales s
JOIN gold_products p ON s.product_id = p.product_id
JOIN silver_category c ON p.category_id = c.category_id
GROUP BY c.category_id, c.category_name
ORDER BY total_revenue DESC NULLS LAST
