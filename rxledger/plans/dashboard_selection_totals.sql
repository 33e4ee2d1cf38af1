SELECT month, therapy_area, payer_type, payer_name, claim_status, count(*) AS claims,
  CAST(coalesce(sum(billed_amount_usd), 0) AS DECIMAL(20,2)) AS billed, CAST(coalesce(sum(paid_amount_usd), 0) AS DECIMAL(20,2)) AS paid
FROM wide WHERE month IS NOT NULL AND therapy_area IS NOT NULL AND payer_type IS NOT NULL
GROUP BY month, therapy_area, payer_type, payer_name, claim_status
