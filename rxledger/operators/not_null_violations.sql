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
