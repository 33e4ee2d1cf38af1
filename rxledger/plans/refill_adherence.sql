SELECT therapy_area, patient_count, avg_fills_per_patient, avg_max_refill, avg_total_paid_per_patient,
  adherent_patients, (CASE WHEN (patient_count) = 0 THEN NULL ELSE (sign((10000 * CAST(adherent_patients AS HUGEINT))) * sign(CAST(patient_count AS HUGEINT)) * ((2 * abs((10000 * CAST(adherent_patients AS HUGEINT))) + abs(CAST(patient_count AS HUGEINT))) // (2 * abs(CAST(patient_count AS HUGEINT))))) / 100.0 END) AS adherence_rate_pct
FROM (
  SELECT therapy_area, count(*) AS patient_count, (CASE WHEN count(total_fills) = 0 THEN NULL ELSE (sign((100 * CAST(sum(total_fills) AS HUGEINT))) * sign(CAST(count(total_fills) AS HUGEINT)) * ((2 * abs((100 * CAST(sum(total_fills) AS HUGEINT))) + abs(CAST(count(total_fills) AS HUGEINT))) // (2 * abs(CAST(count(total_fills) AS HUGEINT))))) / 100.0 END) AS avg_fills_per_patient,
    (CASE WHEN count(max_refill_num) = 0 THEN NULL ELSE (sign((100 * CAST(sum(max_refill_num) AS HUGEINT))) * sign(CAST(count(max_refill_num) AS HUGEINT)) * ((2 * abs((100 * CAST(sum(max_refill_num) AS HUGEINT))) + abs(CAST(count(max_refill_num) AS HUGEINT))) // (2 * abs(CAST(count(max_refill_num) AS HUGEINT))))) / 100.0 END) AS avg_max_refill, (CASE WHEN count(total_paid) = 0 THEN NULL ELSE (sign(CAST((sum(total_paid)) * 100 AS HUGEINT)) * sign(CAST(count(total_paid) AS HUGEINT)) * ((2 * abs(CAST((sum(total_paid)) * 100 AS HUGEINT)) + abs(CAST(count(total_paid) AS HUGEINT))) // (2 * abs(CAST(count(total_paid) AS HUGEINT))))) / 100.0 END) AS avg_total_paid_per_patient,
    CAST(count(*) FILTER (WHERE total_fills >= 3) AS BIGINT) AS adherent_patients
  FROM (SELECT c.patient_id, d.therapy_area, count(*) AS total_fills, max(e.refill_number) AS max_refill_num,
  min(c.service_date) AS first_fill_date, max(c.service_date) AS last_fill_date, sum(c.paid_amount_usd) AS total_paid
FROM clean_claims c JOIN clean_dispensing_events e ON c.claim_id = e.claim_id JOIN clean_drugs d ON c.drug_id = d.drug_id
WHERE c.claim_status = 'Approved'
GROUP BY c.patient_id, d.therapy_area) GROUP BY therapy_area
) ORDER BY adherence_rate_pct DESC
