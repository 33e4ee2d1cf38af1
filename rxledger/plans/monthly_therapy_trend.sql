SELECT CAST(date_trunc('month', c.service_date) AS DATE) AS month, d.therapy_area,
  count(*) AS claim_count, sum(c.billed_amount_usd) AS total_billed, sum(c.paid_amount_usd) AS total_paid,
  (CASE WHEN count(c.billed_amount_usd) = 0 THEN NULL ELSE (sign(CAST((sum(c.billed_amount_usd)) * 100 AS HUGEINT)) * sign(CAST(count(c.billed_amount_usd) AS HUGEINT)) * ((2 * abs(CAST((sum(c.billed_amount_usd)) * 100 AS HUGEINT)) + abs(CAST(count(c.billed_amount_usd) AS HUGEINT))) // (2 * abs(CAST(count(c.billed_amount_usd) AS HUGEINT))))) / 100.0 END) AS avg_claim_value
FROM clean_claims c JOIN clean_drugs d ON c.drug_id = d.drug_id
GROUP BY 1, 2 ORDER BY 1, 2
