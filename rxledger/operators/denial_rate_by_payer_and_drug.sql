SELECT payer_id, drug_id, total_claims, denied_claims, (CASE WHEN (total_claims) = 0 THEN NULL ELSE (sign((10000 * CAST(denied_claims AS HUGEINT))) * sign(CAST(total_claims AS HUGEINT)) * ((2 * abs((10000 * CAST(denied_claims AS HUGEINT))) + abs(CAST(total_claims AS HUGEINT))) // (2 * abs(CAST(total_claims AS HUGEINT))))) / 100.0 END) AS denial_rate_pct FROM (
  SELECT payer_id, drug_id, count(*) AS total_claims, CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied_claims
  FROM clean_claims GROUP BY 1, 2
)
