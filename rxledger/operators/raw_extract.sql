SELECT * FROM raw_claims
