, aged AS (
    SELECT s.*, (date_diff('month', date_trunc('month', p.launch_date), date_trunc('month', s.sale_date)))::INTEGER AS age_months
    FROM gold_sales s JOIN gold_products p ON s.product_id = p.product_id WHERE p.launch_date IS NOT NULL AND s.sale_date IS NOT NULL
), ages AS (
    SELECT m.a::INTEGER AS age_months, count(*) AS observed_products
    FROM gold_products p, generate_series(-400, 400) AS m(a)
    WHERE date_trunc('month', p.launch_date) + to_months(m.a::INTEGER)
          BETWEEN (SELECT date_trunc('month', min(sale_date)) FROM gold_sales) AND (SELECT max(sale_date) FROM gold_sales)
    GROUP BY 1
)
SELECT g.age_months, g.observed_products, count(DISTINCT a.product_id) AS sold_products,
       COALESCE(sum(a.quantity), 0)::BIGINT AS units_sold, COALESCE(sum(a.total_revenue::DECIMAL(22, 4)), 0)::DOUBLE AS total_revenue,
       COALESCE(sum(a.total_revenue::DECIMAL(22, 4)), 0)::DOUBLE / g.observed_products AS revenue_per_product
FROM ages g LEFT JOIN aged a ON a.age_months = g.age_months
GROUP BY g.age_months, g.observed_products
