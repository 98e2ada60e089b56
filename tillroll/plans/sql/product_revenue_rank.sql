SELECT product_id, category_id, units, revenue,
       CAST(rank() OVER (PARTITION BY category_id ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank_in_category,
       CASE WHEN sum(rev) OVER (PARTITION BY category_id) <> 0
            THEN revenue / (sum(rev) OVER (PARTITION BY category_id))::DOUBLE END AS category_share
FROM (SELECT s.product_id, p.category_id, sum(s.quantity)::BIGINT AS units,
             sum(s.total_revenue::DECIMAL(22, 4)) AS rev, sum(s.total_revenue::DECIMAL(22, 4))::DOUBLE AS revenue
      FROM gold_sales s JOIN gold_products p ON s.product_id = p.product_id
      GROUP BY s.product_id, p.category_id)
