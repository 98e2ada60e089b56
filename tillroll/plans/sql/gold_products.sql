SELECT * FROM gold_products
