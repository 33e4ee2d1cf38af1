SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations, 'not_null' AS kind, violations = 0 AS passed FROM (
SELECT 'payers' AS table_name, 'payer_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE payer_id IS NULL) AS BIGINT) AS violations FROM clean_payers
UNION ALL SELECT 'payers' AS table_name, 'payer_name_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE payer_name IS NULL) AS BIGINT) AS violations FROM clean_payers
UNION ALL SELECT 'payers' AS table_name, 'payer_type_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE payer_type IS NULL) AS BIGINT) AS violations FROM clean_payers
UNION ALL SELECT 'drugs' AS table_name, 'drug_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE drug_id IS NULL) AS BIGINT) AS violations FROM clean_drugs
UNION ALL SELECT 'drugs' AS table_name, 'brand_name_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE brand_name IS NULL) AS BIGINT) AS violations FROM clean_drugs
UNION ALL SELECT 'drugs' AS table_name, 'generic_name_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE generic_name IS NULL) AS BIGINT) AS violations FROM clean_drugs
UNION ALL SELECT 'drugs' AS table_name, 'therapy_area_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE therapy_area IS NULL) AS BIGINT) AS violations FROM clean_drugs
UNION ALL SELECT 'drugs' AS table_name, 'manufacturer_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE manufacturer IS NULL) AS BIGINT) AS violations FROM clean_drugs
UNION ALL SELECT 'drugs' AS table_name, 'avg_monthly_cost_usd_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE avg_monthly_cost_usd IS NULL) AS BIGINT) AS violations FROM clean_drugs
UNION ALL SELECT 'prescribers' AS table_name, 'prescriber_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE prescriber_id IS NULL) AS BIGINT) AS violations FROM clean_prescribers
UNION ALL SELECT 'prescribers' AS table_name, 'npi_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE npi IS NULL) AS BIGINT) AS violations FROM clean_prescribers
UNION ALL SELECT 'prescribers' AS table_name, 'specialty_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE specialty IS NULL) AS BIGINT) AS violations FROM clean_prescribers
UNION ALL SELECT 'prescribers' AS table_name, 'state_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS violations FROM clean_prescribers
UNION ALL SELECT 'patients' AS table_name, 'patient_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violations FROM clean_patients
UNION ALL SELECT 'patients' AS table_name, 'state_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS violations FROM clean_patients
UNION ALL SELECT 'patients' AS table_name, 'insurance_type_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE insurance_type IS NULL) AS BIGINT) AS violations FROM clean_patients
UNION ALL SELECT 'patients' AS table_name, 'enrollment_date_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE enrollment_date IS NULL) AS BIGINT) AS violations FROM clean_patients
UNION ALL SELECT 'claims' AS table_name, 'claim_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE claim_id IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'patient_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE patient_id IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'drug_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE drug_id IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'prescriber_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE prescriber_id IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'payer_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE payer_id IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'service_date_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE service_date IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'claim_status_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE claim_status IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'billed_amount_usd_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE billed_amount_usd IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'paid_amount_usd_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE paid_amount_usd IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'claims' AS table_name, 'patient_copay_usd_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE patient_copay_usd IS NULL) AS BIGINT) AS violations FROM clean_claims
UNION ALL SELECT 'dispensing_events' AS table_name, 'dispense_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE dispense_id IS NULL) AS BIGINT) AS violations FROM clean_dispensing_events
UNION ALL SELECT 'dispensing_events' AS table_name, 'claim_id_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE claim_id IS NULL) AS BIGINT) AS violations FROM clean_dispensing_events
UNION ALL SELECT 'dispensing_events' AS table_name, 'dispense_date_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE dispense_date IS NULL) AS BIGINT) AS violations FROM clean_dispensing_events
UNION ALL SELECT 'dispensing_events' AS table_name, 'delivery_method_not_null' AS constraint_name, CAST(count(*) FILTER (WHERE delivery_method IS NULL) AS BIGINT) AS violations FROM clean_dispensing_events
)
UNION ALL
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations, 'unique' AS kind, violations = 0 AS passed FROM (
SELECT 'payers' AS table_name, 'payers_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT payer_id FROM clean_payers WHERE payer_id IS NOT NULL GROUP BY payer_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'drugs' AS table_name, 'drugs_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT drug_id FROM clean_drugs WHERE drug_id IS NOT NULL GROUP BY drug_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'prescribers' AS table_name, 'prescribers_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT prescriber_id FROM clean_prescribers WHERE prescriber_id IS NOT NULL GROUP BY prescriber_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'prescribers' AS table_name, 'prescribers_npi_key' AS constraint_name, (SELECT count(*) FROM (SELECT npi FROM clean_prescribers WHERE npi IS NOT NULL GROUP BY npi HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'patients' AS table_name, 'patients_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT patient_id FROM clean_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'claims' AS table_name, 'claims_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT claim_id FROM clean_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dispensing_events' AS table_name, 'dispensing_events_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT dispense_id FROM clean_dispensing_events WHERE dispense_id IS NOT NULL GROUP BY dispense_id HAVING count(*) > 1)) AS violations
)
UNION ALL
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations, 'check' AS kind, violations = 0 AS passed FROM (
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
)
UNION ALL
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations, 'type_bound' AS kind, violations = 0 AS passed FROM (
SELECT 'payers' AS table_name, 'payer_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(payer_id) > 10) AS BIGINT) AS violations FROM staged_payers WHERE reject IS NULL
UNION ALL SELECT 'payers' AS table_name, 'payer_name_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(payer_name) > 100) AS BIGINT) AS violations FROM staged_payers WHERE reject IS NULL
UNION ALL SELECT 'payers' AS table_name, 'payer_type_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(payer_type) > 30) AS BIGINT) AS violations FROM staged_payers WHERE reject IS NULL
UNION ALL SELECT 'drugs' AS table_name, 'drug_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(drug_id) > 10) AS BIGINT) AS violations FROM staged_drugs WHERE reject IS NULL
UNION ALL SELECT 'drugs' AS table_name, 'brand_name_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(brand_name) > 100) AS BIGINT) AS violations FROM staged_drugs WHERE reject IS NULL
UNION ALL SELECT 'drugs' AS table_name, 'generic_name_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(generic_name) > 100) AS BIGINT) AS violations FROM staged_drugs WHERE reject IS NULL
UNION ALL SELECT 'drugs' AS table_name, 'therapy_area_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(therapy_area) > 60) AS BIGINT) AS violations FROM staged_drugs WHERE reject IS NULL
UNION ALL SELECT 'drugs' AS table_name, 'manufacturer_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(manufacturer) > 100) AS BIGINT) AS violations FROM staged_drugs WHERE reject IS NULL
UNION ALL SELECT 'drugs', 'avg_monthly_cost_usd_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_avg_monthly_cost_usd, '[+-]?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(raw_avg_monthly_cost_usd AS DOUBLE)) >= 100000000) AS BIGINT) FROM staged_drugs WHERE reject IS NULL
UNION ALL SELECT 'prescribers' AS table_name, 'prescriber_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(prescriber_id) > 10) AS BIGINT) AS violations FROM staged_prescribers WHERE reject IS NULL
UNION ALL SELECT 'prescribers' AS table_name, 'npi_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(npi) > 10) AS BIGINT) AS violations FROM staged_prescribers WHERE reject IS NULL
UNION ALL SELECT 'prescribers' AS table_name, 'specialty_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(specialty) > 80) AS BIGINT) AS violations FROM staged_prescribers WHERE reject IS NULL
UNION ALL SELECT 'prescribers' AS table_name, 'state_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(state) > 2) AS BIGINT) AS violations FROM staged_prescribers WHERE reject IS NULL
UNION ALL SELECT 'patients' AS table_name, 'patient_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(patient_id) > 10) AS BIGINT) AS violations FROM staged_patients WHERE reject IS NULL
UNION ALL SELECT 'patients' AS table_name, 'gender_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(gender) > 6) AS BIGINT) AS violations FROM staged_patients WHERE reject IS NULL
UNION ALL SELECT 'patients' AS table_name, 'state_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(state) > 2) AS BIGINT) AS violations FROM staged_patients WHERE reject IS NULL
UNION ALL SELECT 'patients' AS table_name, 'insurance_type_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(insurance_type) > 20) AS BIGINT) AS violations FROM staged_patients WHERE reject IS NULL
UNION ALL SELECT 'patients', 'age_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_age, '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(raw_age AS DOUBLE) < -32768 OR TRY_CAST(raw_age AS DOUBLE) > 32767)) AS BIGINT) FROM staged_patients WHERE reject IS NULL
UNION ALL SELECT 'claims' AS table_name, 'claim_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(claim_id) > 12) AS BIGINT) AS violations FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims' AS table_name, 'patient_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(patient_id) > 10) AS BIGINT) AS violations FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims' AS table_name, 'drug_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(drug_id) > 10) AS BIGINT) AS violations FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims' AS table_name, 'prescriber_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(prescriber_id) > 10) AS BIGINT) AS violations FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims' AS table_name, 'payer_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(payer_id) > 10) AS BIGINT) AS violations FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims' AS table_name, 'claim_status_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(claim_status) > 20) AS BIGINT) AS violations FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims' AS table_name, 'diagnosis_code_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(diagnosis_code) > 10) AS BIGINT) AS violations FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims' AS table_name, 'denial_reason_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(denial_reason) > 100) AS BIGINT) AS violations FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims', 'billed_amount_usd_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_billed_amount_usd, '[+-]?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(raw_billed_amount_usd AS DOUBLE)) >= 100000000) AS BIGINT) FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims', 'paid_amount_usd_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_paid_amount_usd, '[+-]?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(raw_paid_amount_usd AS DOUBLE)) >= 100000000) AS BIGINT) FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims', 'patient_copay_usd_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_patient_copay_usd, '[+-]?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(raw_patient_copay_usd AS DOUBLE)) >= 100000000) AS BIGINT) FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims', 'days_supply_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_days_supply, '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(raw_days_supply AS DOUBLE) < -32768 OR TRY_CAST(raw_days_supply AS DOUBLE) > 32767)) AS BIGINT) FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'claims', 'quantity_dispensed_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_quantity_dispensed, '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(raw_quantity_dispensed AS DOUBLE) < -32768 OR TRY_CAST(raw_quantity_dispensed AS DOUBLE) > 32767)) AS BIGINT) FROM staged_claims WHERE reject IS NULL
UNION ALL SELECT 'dispensing_events' AS table_name, 'dispense_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(dispense_id) > 12) AS BIGINT) AS violations FROM staged_dispensing_events WHERE reject IS NULL
UNION ALL SELECT 'dispensing_events' AS table_name, 'claim_id_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(claim_id) > 12) AS BIGINT) AS violations FROM staged_dispensing_events WHERE reject IS NULL
UNION ALL SELECT 'dispensing_events' AS table_name, 'delivery_method_length' AS constraint_name, CAST(count(*) FILTER (WHERE length(delivery_method) > 40) AS BIGINT) AS violations FROM staged_dispensing_events WHERE reject IS NULL
UNION ALL SELECT 'dispensing_events', 'refill_number_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_refill_number, '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(raw_refill_number AS DOUBLE) < -32768 OR TRY_CAST(raw_refill_number AS DOUBLE) > 32767)) AS BIGINT) FROM staged_dispensing_events WHERE reject IS NULL
UNION ALL SELECT 'dispensing_events', 'days_to_ship_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_days_to_ship, '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(raw_days_to_ship AS DOUBLE) < -32768 OR TRY_CAST(raw_days_to_ship AS DOUBLE) > 32767)) AS BIGINT) FROM staged_dispensing_events WHERE reject IS NULL
UNION ALL SELECT 'dispensing_events', 'days_to_deliver_range', CAST(count(*) FILTER (WHERE regexp_full_match(raw_days_to_deliver, '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(raw_days_to_deliver AS DOUBLE) < -32768 OR TRY_CAST(raw_days_to_deliver AS DOUBLE) > 32767)) AS BIGINT) FROM staged_dispensing_events WHERE reject IS NULL
)
UNION ALL
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations, 'foreign_key' AS kind, violations = 0 AS passed FROM (
SELECT 'claims' AS table_name, 'claims_patient_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_claims x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_patients y WHERE y.patient_id = x.patient_id)) AS violations
UNION ALL SELECT 'claims' AS table_name, 'claims_drug_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_claims x WHERE x.drug_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_drugs y WHERE y.drug_id = x.drug_id)) AS violations
UNION ALL SELECT 'claims' AS table_name, 'claims_prescriber_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_claims x WHERE x.prescriber_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_prescribers y WHERE y.prescriber_id = x.prescriber_id)) AS violations
UNION ALL SELECT 'claims' AS table_name, 'claims_payer_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_claims x WHERE x.payer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_payers y WHERE y.payer_id = x.payer_id)) AS violations
UNION ALL SELECT 'dispensing_events' AS table_name, 'dispensing_events_claim_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_dispensing_events x WHERE x.claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_claims y WHERE y.claim_id = x.claim_id)) AS violations
)
