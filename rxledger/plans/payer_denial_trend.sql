SELECT payer_id, payer_name, month, total_claims, denied_claims, (CASE WHEN (total_claims) = 0 THEN NULL ELSE (sign((10000 * CAST(denied_claims AS HUGEINT))) * sign(CAST(total_claims AS HUGEINT)) * ((2 * abs((10000 * CAST(denied_claims AS HUGEINT))) + abs(CAST(total_claims AS HUGEINT))) // (2 * abs(CAST(total_claims AS HUGEINT))))) / 100.0 END) AS denial_rate_pct FROM (
  SELECT c.payer_id, y.payer_name, CAST(date_trunc('month', c.service_date) AS DATE) AS month, count(*) AS total_claims,
    count(*) FILTER (WHERE c.claim_status = 'Denied') AS denied_claims
  FROM clean_claims c JOIN clean_payers y ON c.payer_id = y.payer_id GROUP BY 1, 2, 3
)
