SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together,
       any_value(na.n) AS baskets_a, any_value(nb.n) AS baskets_b,
       count(*) * (SELECT count(DISTINCT sale_id) FROM gold_sales WHERE quantity > 0)::DOUBLE / (any_value(na.n) * any_value(nb.n)) AS lift
FROM (SELECT DISTINCT sale_id, product_id FROM gold_sales WHERE quantity > 0) a
JOIN (SELECT DISTINCT sale_id, product_id FROM gold_sales WHERE quantity > 0) b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
JOIN (SELECT product_id, count(DISTINCT sale_id) AS n FROM gold_sales WHERE quantity > 0 GROUP BY 1) na ON na.product_id = a.product_id
JOIN (SELECT product_id, count(DISTINCT sale_id) AS n FROM gold_sales WHERE quantity > 0 GROUP BY 1) nb ON nb.product_id = b.product_id
GROUP BY 1, 2
