SELECT * FROM std_stores
