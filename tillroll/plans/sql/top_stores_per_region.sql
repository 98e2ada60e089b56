SELECT store_region, rank_by_region, store_id, store_name, total_store_revenue
FROM gold_stores WHERE store_region IS NOT NULL AND rank_by_region <= 3
