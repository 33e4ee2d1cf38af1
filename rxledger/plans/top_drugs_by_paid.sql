SELECT brand_name, generic_name, therapy_area, manufacturer, total_claims, approved_claims, total_paid_usd,
  avg_paid_per_claim, (CASE WHEN (sum(total_paid_usd) OVER ()) = 0 THEN NULL ELSE (sign((10000 * CAST((total_paid_usd) * 100 AS HUGEINT))) * sign(CAST((sum(total_paid_usd) OVER ()) * 100 AS HUGEINT)) * ((2 * abs((10000 * CAST((total_paid_usd) * 100 AS HUGEINT))) + abs(CAST((sum(total_paid_usd) OVER ()) * 100 AS HUGEINT))) // (2 * abs(CAST((sum(total_paid_usd) OVER ()) * 100 AS HUGEINT))))) / 100.0 END) AS pct_of_total_spend
FROM (
  SELECT d.drug_id, d.brand_name, d.generic_name, d.therapy_area, d.manufacturer, count(*) AS total_claims,
    CAST(count(*) FILTER (WHERE c.claim_status = 'Approved') AS BIGINT) AS approved_claims, sum(c.paid_amount_usd) AS total_paid_usd,
    (CASE WHEN count(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END) = 0 THEN NULL ELSE (sign(CAST((sum(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END)) * 100 AS HUGEINT)) * sign(CAST(count(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END) AS HUGEINT)) * ((2 * abs(CAST((sum(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END)) * 100 AS HUGEINT)) + abs(CAST(count(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END) AS HUGEINT))) // (2 * abs(CAST(count(CASE WHEN c.claim_status = 'Approved' THEN c.paid_amount_usd END) AS HUGEINT))))) / 100.0 END) AS avg_paid_per_claim
  FROM clean_claims c JOIN clean_drugs d ON c.drug_id = d.drug_id
  GROUP BY d.drug_id, d.brand_name, d.generic_name, d.therapy_area, d.manufacturer
)
ORDER BY total_paid_usd DESC NULLS FIRST, drug_id LIMIT 10
