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
