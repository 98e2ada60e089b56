SELECT * FROM std_categories
