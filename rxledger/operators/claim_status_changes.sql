SELECT t.claim_status AS old_status, b.claim_status AS new_status, count(*) AS claims,
  CAST(coalesce(sum(t.paid_amount_usd), 0) AS DECIMAL(20,2)) AS paid_before, CAST(coalesce(sum(b.paid_amount_usd), 0) AS DECIMAL(20,2)) AS paid_after
FROM clean_claims_delta b LEFT JOIN clean_claims t ON t.claim_id IS NOT DISTINCT FROM b.claim_id GROUP BY 1, 2
