SELECT coalesce(b.claim_id, t.claim_id) AS claim_id,
  CASE WHEN b.in_batch THEN b.patient_id ELSE t.patient_id END AS patient_id,
  CASE WHEN b.in_batch THEN b.drug_id ELSE t.drug_id END AS drug_id,
  CASE WHEN b.in_batch THEN b.prescriber_id ELSE t.prescriber_id END AS prescriber_id,
  CASE WHEN b.in_batch THEN b.payer_id ELSE t.payer_id END AS payer_id,
  CASE WHEN b.in_batch THEN b.service_date ELSE t.service_date END AS service_date,
  CASE WHEN b.in_batch THEN b.claim_status ELSE t.claim_status END AS claim_status,
  CASE WHEN b.in_batch THEN b.billed_amount_usd ELSE t.billed_amount_usd END AS billed_amount_usd,
  CASE WHEN b.in_batch THEN b.paid_amount_usd ELSE t.paid_amount_usd END AS paid_amount_usd,
  CASE WHEN b.in_batch THEN b.patient_copay_usd ELSE t.patient_copay_usd END AS patient_copay_usd,
  CASE WHEN b.in_batch THEN b.diagnosis_code ELSE t.diagnosis_code END AS diagnosis_code,
  CASE WHEN b.in_batch THEN b.denial_reason ELSE t.denial_reason END AS denial_reason,
  CASE WHEN b.in_batch THEN b.days_supply ELSE t.days_supply END AS days_supply,
  CASE WHEN b.in_batch THEN b.quantity_dispensed ELSE t.quantity_dispensed END AS quantity_dispensed,
  CASE WHEN t.in_target THEN TIMESTAMP '2025-01-01 00:00:00' ELSE TIMESTAMP '2025-04-01 00:00:00' END AS created_at,
  CASE WHEN b.in_batch THEN TIMESTAMP '2025-04-01 00:00:00' ELSE TIMESTAMP '2025-01-01 00:00:00' END AS updated_at
FROM (SELECT *, TRUE AS in_target FROM clean_claims) t
FULL OUTER JOIN (SELECT *, TRUE AS in_batch FROM clean_claims_delta) b ON t.claim_id IS NOT DISTINCT FROM b.claim_id
