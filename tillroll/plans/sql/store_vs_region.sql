SELECT g.*, m.avg_region_revenue, g.total_store_revenue - m.avg_region_revenue AS revenue_vs_region_avg
FROM gold_stores g
JOIN (SELECT store_region, avg(total_store_revenue::DECIMAL(38, 4))::DOUBLE AS avg_region_revenue
      FROM gold_stores WHERE store_region = 'APAC' GROUP BY store_region) m
  ON g.store_region = m.store_region
ORDER BY g.store_region, g.rank_by_region
