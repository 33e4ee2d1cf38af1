SELECT total_claims, approved_claims, denied_claims, pending_claims,
  (CASE WHEN (total_claims) = 0 THEN NULL ELSE (sign((10000 * CAST(approved_claims AS HUGEINT))) * sign(CAST(total_claims AS HUGEINT)) * ((2 * abs((10000 * CAST(approved_claims AS HUGEINT))) + abs(CAST(total_claims AS HUGEINT))) // (2 * abs(CAST(total_claims AS HUGEINT))))) / 100.0 END) AS approval_rate_pct,
  total_billed_usd, total_paid_usd, avg_patient_copay_usd,
  (CASE WHEN (total_billed_usd) = 0 THEN NULL ELSE (sign((10000 * CAST((total_paid_usd) * 100 AS HUGEINT))) * sign(CAST((total_billed_usd) * 100 AS HUGEINT)) * ((2 * abs((10000 * CAST((total_paid_usd) * 100 AS HUGEINT))) + abs(CAST((total_billed_usd) * 100 AS HUGEINT))) // (2 * abs(CAST((total_billed_usd) * 100 AS HUGEINT))))) / 100.0 END) AS payment_ratio_pct
FROM (
  SELECT count(*) AS total_claims,
    CAST(count(*) FILTER (WHERE claim_status = 'Approved') AS BIGINT) AS approved_claims,
    CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied_claims,
    CAST(count(*) FILTER (WHERE claim_status = 'Pending') AS BIGINT) AS pending_claims,
    sum(billed_amount_usd) AS total_billed_usd, sum(paid_amount_usd) AS total_paid_usd,
    (CASE WHEN count(CASE WHEN claim_status = 'Approved' THEN patient_copay_usd END) = 0 THEN NULL ELSE (sign(CAST((sum(CASE WHEN claim_status = 'Approved' THEN patient_copay_usd END)) * 100 AS HUGEINT)) * sign(CAST(count(CASE WHEN claim_status = 'Approved' THEN patient_copay_usd END) AS HUGEINT)) * ((2 * abs(CAST((sum(CASE WHEN claim_status = 'Approved' THEN patient_copay_usd END)) * 100 AS HUGEINT)) + abs(CAST(count(CASE WHEN claim_status = 'Approved' THEN patient_copay_usd END) AS HUGEINT))) // (2 * abs(CAST(count(CASE WHEN claim_status = 'Approved' THEN patient_copay_usd END) AS HUGEINT))))) / 100.0 END) AS avg_patient_copay_usd
  FROM clean_claims
)
