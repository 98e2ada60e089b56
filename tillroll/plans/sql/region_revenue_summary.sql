SELECT store_region, count(*)::BIGINT AS stores, count(total_store_revenue)::BIGINT AS stores_with_sales,
       sum(total_store_revenue::DECIMAL(38, 4))::DOUBLE AS total_revenue,
       avg(total_store_revenue::DECIMAL(38, 4))::DOUBLE AS avg_store_revenue
FROM gold_stores GROUP BY store_region
