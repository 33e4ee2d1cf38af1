SELECT payer_name, payer_type, total_claims, total_billed, total_paid, avg_copay,
  (CASE WHEN (total_claims) = 0 THEN NULL ELSE (sign((10000 * CAST(denied AS HUGEINT))) * sign(CAST(total_claims AS HUGEINT)) * ((2 * abs((10000 * CAST(denied AS HUGEINT))) + abs(CAST(total_claims AS HUGEINT))) // (2 * abs(CAST(total_claims AS HUGEINT))))) / 100.0 END) AS denial_rate_pct
FROM (
  SELECT y.payer_id, y.payer_name, y.payer_type, count(*) AS total_claims, sum(c.billed_amount_usd) AS total_billed,
    sum(c.paid_amount_usd) AS total_paid, (CASE WHEN count(CASE WHEN c.claim_status = 'Approved' THEN c.patient_copay_usd END) = 0 THEN NULL ELSE (sign(CAST((sum(CASE WHEN c.claim_status = 'Approved' THEN c.patient_copay_usd END)) * 100 AS HUGEINT)) * sign(CAST(count(CASE WHEN c.claim_status = 'Approved' THEN c.patient_copay_usd END) AS HUGEINT)) * ((2 * abs(CAST((sum(CASE WHEN c.claim_status = 'Approved' THEN c.patient_copay_usd END)) * 100 AS HUGEINT)) + abs(CAST(count(CASE WHEN c.claim_status = 'Approved' THEN c.patient_copay_usd END) AS HUGEINT))) // (2 * abs(CAST(count(CASE WHEN c.claim_status = 'Approved' THEN c.patient_copay_usd END) AS HUGEINT))))) / 100.0 END) AS avg_copay,
    count(*) FILTER (WHERE c.claim_status = 'Denied') AS denied
  FROM clean_claims c JOIN clean_payers y ON c.payer_id = y.payer_id
  GROUP BY 1, 2, 3
) ORDER BY total_paid DESC NULLS FIRST
