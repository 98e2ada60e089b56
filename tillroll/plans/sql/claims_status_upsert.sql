SELECT * FROM silver_warranty
