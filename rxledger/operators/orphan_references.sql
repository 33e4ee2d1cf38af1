SELECT 'claims' AS table_name, 'claims_patient_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_claims x WHERE x.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_patients y WHERE y.patient_id = x.patient_id)) AS violations
UNION ALL SELECT 'claims' AS table_name, 'claims_drug_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_claims x WHERE x.drug_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_drugs y WHERE y.drug_id = x.drug_id)) AS violations
UNION ALL SELECT 'claims' AS table_name, 'claims_prescriber_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_claims x WHERE x.prescriber_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_prescribers y WHERE y.prescriber_id = x.prescriber_id)) AS violations
UNION ALL SELECT 'claims' AS table_name, 'claims_payer_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_claims x WHERE x.payer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_payers y WHERE y.payer_id = x.payer_id)) AS violations
UNION ALL SELECT 'dispensing_events' AS table_name, 'dispensing_events_claim_id_fkey' AS constraint_name, (SELECT count(*) FROM clean_dispensing_events x WHERE x.claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_claims y WHERE y.claim_id = x.claim_id)) AS violations
