SELECT brand_name, therapy_area, sum(paid_amount_usd) AS paid_amount_usd FROM sliced
WHERE claim_status = 'Approved' AND brand_name IS NOT NULL AND therapy_area IS NOT NULL
GROUP BY 1, 2 ORDER BY paid_amount_usd DESC, brand_name, therapy_area LIMIT 10
