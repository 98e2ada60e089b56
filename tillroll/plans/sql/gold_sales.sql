SELECT * FROM gold_sales
