SELECT quarter, sum(billed_amount_usd) AS billed, sum(paid_amount_usd) AS paid FROM sliced WHERE quarter IS NOT NULL GROUP BY 1
