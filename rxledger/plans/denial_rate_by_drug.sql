SELECT brand_name, (CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS DOUBLE) * CAST(100.0 AS DOUBLE)) / CAST(count(*) AS DOUBLE) AS denial_rate, count(*) AS total_claims
FROM sliced WHERE brand_name IS NOT NULL GROUP BY brand_name ORDER BY denial_rate DESC, brand_name LIMIT 10
