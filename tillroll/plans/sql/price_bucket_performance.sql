SELECT p.price_bucket, count(*)::BIGINT AS products, count(s.product_id)::BIGINT AS products_sold,
       COALESCE(sum(s.n), 0)::BIGINT AS lines, COALESCE(sum(s.units), 0)::BIGINT AS units,
       sum(s.rev)::DOUBLE AS revenue
FROM gold_products p
LEFT JOIN (SELECT product_id, count(*) AS n, sum(quantity) AS units, sum(total_revenue::DECIMAL(22, 4)) AS rev
           FROM gold_sales GROUP BY product_id) s ON p.product_id = s.product_id
GROUP BY p.price_bucket
