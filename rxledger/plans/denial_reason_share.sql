SELECT brand_name, denial_reason, denial_count,
  (CASE WHEN (sum(denial_count) OVER (PARTITION BY brand_name)) = 0 THEN NULL ELSE (sign((10000 * CAST(denial_count AS HUGEINT))) * sign(CAST(sum(denial_count) OVER (PARTITION BY brand_name) AS HUGEINT)) * ((2 * abs((10000 * CAST(denial_count AS HUGEINT))) + abs(CAST(sum(denial_count) OVER (PARTITION BY brand_name) AS HUGEINT))) // (2 * abs(CAST(sum(denial_count) OVER (PARTITION BY brand_name) AS HUGEINT))))) / 100.0 END) AS pct_of_drug_denials
FROM (
  SELECT d.brand_name, c.denial_reason, count(*) AS denial_count
  FROM clean_claims c JOIN clean_drugs d ON c.drug_id = d.drug_id
  WHERE c.claim_status = 'Denied' GROUP BY 1, 2
) ORDER BY brand_name, denial_count DESC
