SELECT * FROM gold_stores
