SELECT * FROM std_products
