SELECT 'payers' AS table_name, 'payers_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT payer_id FROM clean_payers WHERE payer_id IS NOT NULL GROUP BY payer_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'drugs' AS table_name, 'drugs_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT drug_id FROM clean_drugs WHERE drug_id IS NOT NULL GROUP BY drug_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'prescribers' AS table_name, 'prescribers_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT prescriber_id FROM clean_prescribers WHERE prescriber_id IS NOT NULL GROUP BY prescriber_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'prescribers' AS table_name, 'prescribers_npi_key' AS constraint_name, (SELECT count(*) FROM (SELECT npi FROM clean_prescribers WHERE npi IS NOT NULL GROUP BY npi HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'patients' AS table_name, 'patients_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT patient_id FROM clean_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'claims' AS table_name, 'claims_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT claim_id FROM clean_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dispensing_events' AS table_name, 'dispensing_events_pkey' AS constraint_name, (SELECT count(*) FROM (SELECT dispense_id FROM clean_dispensing_events WHERE dispense_id IS NOT NULL GROUP BY dispense_id HAVING count(*) > 1)) AS violations
