SELECT * FROM std_claims
