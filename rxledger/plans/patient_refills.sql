SELECT c.patient_id, d.therapy_area, count(*) AS total_fills, max(e.refill_number) AS max_refill_num,
  min(c.service_date) AS first_fill_date, max(c.service_date) AS last_fill_date, sum(c.paid_amount_usd) AS total_paid
FROM clean_claims c JOIN clean_dispensing_events e ON c.claim_id = e.claim_id JOIN clean_drugs d ON c.drug_id = d.drug_id
WHERE c.claim_status = 'Approved'
GROUP BY c.patient_id, d.therapy_area
