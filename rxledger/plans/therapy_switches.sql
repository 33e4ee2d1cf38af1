SELECT therapy_area, drug_id, from_drug_id, count(*) AS patients,
  ((20000 * count(*) + sum(count(*)) OVER (PARTITION BY drug_id)) // (2 * sum(count(*)) OVER (PARTITION BY drug_id))) / 100.0 AS pct_of_new_patients
FROM (WITH taken AS (
    SELECT patient_id, drug_id, therapy_area, min(service_date) AS first_fill, max(service_date) AS last_fill, max(service_date + CAST(days_supply AS INTEGER) - 1) AS supplied_to
    FROM clean_claims JOIN clean_drugs USING (drug_id)
    WHERE claim_status = 'Approved' AND patient_id IS NOT NULL AND service_date IS NOT NULL AND therapy_area IS NOT NULL GROUP BY ALL)
  SELECT b.therapy_area, b.drug_id, CASE WHEN b.first_fill - a.supplied_to <= 60 THEN a.drug_id END AS from_drug_id
  FROM taken b LEFT JOIN taken a ON a.patient_id = b.patient_id AND a.therapy_area = b.therapy_area AND a.last_fill < b.first_fill
  QUALIFY row_number() OVER (PARTITION BY b.patient_id, b.drug_id ORDER BY a.last_fill DESC NULLS LAST, a.drug_id) = 1)
GROUP BY therapy_area, drug_id, from_drug_id
