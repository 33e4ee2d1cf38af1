SELECT payer_name, payer_type, sum(paid_amount_usd) AS paid_amount_usd FROM sliced
WHERE claim_status = 'Approved' AND payer_name IS NOT NULL AND payer_type IS NOT NULL GROUP BY 1, 2 ORDER BY paid_amount_usd DESC
