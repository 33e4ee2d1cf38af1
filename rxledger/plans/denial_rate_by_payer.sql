SELECT payer_name, (CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS DOUBLE) * CAST(100.0 AS DOUBLE)) / CAST(count(*) AS DOUBLE) AS denial_rate, count(*) AS volume
FROM sliced WHERE payer_name IS NOT NULL GROUP BY 1
