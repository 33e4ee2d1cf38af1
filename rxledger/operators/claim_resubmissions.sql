SELECT claim_id, count(*) AS lines,
  count(DISTINCT to_json(struct_pack(claim_id, patient_id, drug_id, prescriber_id, payer_id, service_date, claim_status, billed_amount_usd, paid_amount_usd, patient_copay_usd, diagnosis_code, denial_reason, days_supply, quantity_dispensed))) AS versions,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM claims) WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) >= 2
