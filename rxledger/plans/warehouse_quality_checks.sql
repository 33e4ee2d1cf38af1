SELECT 'claims_missing_diagnosis' AS check_name, count(*) FILTER (WHERE diagnosis_code IS NULL) AS issue_count FROM clean_claims
UNION ALL SELECT 'claims_paid_exceeds_billed', count(*) FILTER (WHERE paid_amount_usd > billed_amount_usd) FROM clean_claims
UNION ALL SELECT 'dispensing_missing_delivery_date', count(*) FILTER (WHERE delivery_date IS NULL) FROM clean_dispensing_events
UNION ALL SELECT 'claims_approved_zero_paid', count(*) FILTER (WHERE claim_status = 'Approved' AND paid_amount_usd = 0) FROM clean_claims
UNION ALL SELECT 'patients_missing_state', count(*) FILTER (WHERE state IS NULL OR state = '') FROM clean_patients
