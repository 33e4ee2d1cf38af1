SELECT patient_id, drug_a, drug_b, therapy_area, min(day) AS first_day, max(day) AS last_day, count(*) AS overlap_days
FROM (WITH covered AS (
    SELECT DISTINCT patient_id, drug_id, therapy_area, service_date + CAST(unnest(range(days_supply)) AS INTEGER) AS day
    FROM clean_claims JOIN clean_drugs USING (drug_id)
    WHERE claim_status = 'Approved' AND patient_id IS NOT NULL AND service_date IS NOT NULL AND therapy_area IS NOT NULL)
  SELECT a.patient_id, a.drug_id AS drug_a, b.drug_id AS drug_b, a.therapy_area, a.day
  FROM covered a JOIN covered b ON a.patient_id = b.patient_id AND a.therapy_area = b.therapy_area AND a.day = b.day AND a.drug_id < b.drug_id)
GROUP BY ALL
