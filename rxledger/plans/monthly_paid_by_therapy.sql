SELECT month, therapy_area, sum(paid_amount_usd) AS paid_amount_usd FROM sliced WHERE claim_status = 'Approved' AND month IS NOT NULL AND therapy_area IS NOT NULL GROUP BY 1, 2
