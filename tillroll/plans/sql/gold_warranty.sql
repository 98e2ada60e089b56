SELECT * FROM gold_warranty
