SELECT * FROM sale_txns
