SELECT 'payers' AS table_name, 'payers_payer_type_check' AS constraint_name, count(*) FILTER (WHERE (payer_type IN ('Commercial', 'Government', 'Managed Medicaid')) IS FALSE) AS violations FROM clean_payers
UNION ALL SELECT 'drugs' AS table_name, 'drugs_avg_monthly_cost_usd_check' AS constraint_name, count(*) FILTER (WHERE (avg_monthly_cost_usd > 0) IS FALSE) AS violations FROM clean_drugs
UNION ALL SELECT 'drugs' AS table_name, 'drugs_formulary_tier_check' AS constraint_name, count(*) FILTER (WHERE (formulary_tier BETWEEN 1 AND 5) IS FALSE) AS violations FROM clean_drugs
UNION ALL SELECT 'patients' AS table_name, 'patients_gender_check' AS constraint_name, count(*) FILTER (WHERE (gender IN ('M', 'F', 'Other')) IS FALSE) AS violations FROM clean_patients
UNION ALL SELECT 'patients' AS table_name, 'patients_age_check' AS constraint_name, count(*) FILTER (WHERE (age BETWEEN 0 AND 120) IS FALSE) AS violations FROM clean_patients
UNION ALL SELECT 'patients' AS table_name, 'patients_insurance_type_check' AS constraint_name, count(*) FILTER (WHERE (insurance_type IN ('Commercial', 'Medicare', 'Medicaid')) IS FALSE) AS violations FROM clean_patients
UNION ALL SELECT 'claims' AS table_name, 'claims_claim_status_check' AS constraint_name, count(*) FILTER (WHERE (claim_status IN ('Approved', 'Denied', 'Pending', 'Reversed')) IS FALSE) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'claims_billed_amount_usd_check' AS constraint_name, count(*) FILTER (WHERE (billed_amount_usd >= 0) IS FALSE) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'claims_paid_amount_usd_check' AS constraint_name, count(*) FILTER (WHERE (paid_amount_usd >= 0) IS FALSE) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'claims_patient_copay_usd_check' AS constraint_name, count(*) FILTER (WHERE (patient_copay_usd >= 0) IS FALSE) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'claims_days_supply_check' AS constraint_name, count(*) FILTER (WHERE (days_supply IN (30, 60, 90)) IS FALSE) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'claims_quantity_dispensed_check' AS constraint_name, count(*) FILTER (WHERE (quantity_dispensed > 0) IS FALSE) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'chk_denial_reason' AS constraint_name, count(*) FILTER (WHERE (claim_status <> 'Denied' OR denial_reason IS NOT NULL) IS FALSE) AS violations FROM clean_claims
UNION ALL SELECT 'dispensing_events' AS table_name, 'dispensing_events_refill_number_check' AS constraint_name, count(*) FILTER (WHERE (refill_number >= 0) IS FALSE) AS violations FROM clean_dispensing_events
UNION ALL SELECT 'dispensing_events' AS table_name, 'chk_ship_after_dispense' AS constraint_name, count(*) FILTER (WHERE (ship_date >= dispense_date) IS FALSE) AS violations FROM clean_dispensing_events
UNION ALL SELECT 'dispensing_events' AS table_name, 'chk_deliver_after_ship' AS constraint_name, count(*) FILTER (WHERE (delivery_date >= ship_date) IS FALSE) AS violations FROM clean_dispensing_events
UNION ALL SELECT 'audit_log', 'audit_log_action_check', count(*) FILTER (WHERE (
  CASE WHEN EXISTS (SELECT 1 FROM clean_claims t WHERE t.claim_id IS NOT DISTINCT FROM b.claim_id) THEN 'UPDATE' ELSE 'INSERT' END
  IN ('INSERT', 'UPDATE', 'DELETE')) IS FALSE) FROM clean_claims_delta b
