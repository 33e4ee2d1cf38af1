SELECT claim_status, count(*) AS claim_count FROM clean_claims GROUP BY claim_status
