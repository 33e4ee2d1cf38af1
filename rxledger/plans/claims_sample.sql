SELECT claim_id, patient_id, brand_name, claim_status, billed_amount_usd, paid_amount_usd, service_date, payer_name FROM sliced ORDER BY claim_id NULLS LAST LIMIT 50
