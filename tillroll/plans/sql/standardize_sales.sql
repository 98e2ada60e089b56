SELECT * FROM std_sales
