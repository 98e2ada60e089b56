SELECT * FROM warranty_claims
