SELECT state, total_claims, unique_patients, total_paid_usd, avg_claim_value,
  (CASE WHEN (total_claims) = 0 THEN NULL ELSE (sign((10000 * CAST(denied AS HUGEINT))) * sign(CAST(total_claims AS HUGEINT)) * ((2 * abs((10000 * CAST(denied AS HUGEINT))) + abs(CAST(total_claims AS HUGEINT))) // (2 * abs(CAST(total_claims AS HUGEINT))))) / 100.0 END) AS denial_rate_pct
FROM (
  SELECT p.state, count(*) AS total_claims, count(DISTINCT c.patient_id) AS unique_patients,
    sum(c.paid_amount_usd) AS total_paid_usd, (CASE WHEN count(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END) = 0 THEN NULL ELSE (sign(CAST((sum(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END)) * 100 AS HUGEINT)) * sign(CAST(count(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END) AS HUGEINT)) * ((2 * abs(CAST((sum(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END)) * 100 AS HUGEINT)) + abs(CAST(count(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END) AS HUGEINT))) // (2 * abs(CAST(count(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END) AS HUGEINT))))) / 100.0 END) AS avg_claim_value,
    count(*) FILTER (WHERE c.claim_status = 'Denied') AS denied
  FROM clean_claims c JOIN clean_patients p ON c.patient_id = p.patient_id
  GROUP BY p.state
) ORDER BY total_claims DESC
