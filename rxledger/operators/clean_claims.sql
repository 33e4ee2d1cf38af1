SELECT * FROM clean_claims
