SELECT * FROM silver_category
