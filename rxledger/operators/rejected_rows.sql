SELECT 'payers' AS table_name, payer_id AS key_value, 'duplicate key' AS reason, source_file, line_no
  FROM raw_payers QUALIFY row_number() OVER (PARTITION BY payer_id ORDER BY source_file, line_no) > 1
UNION ALL
  SELECT 'payers', payer_id, reject, source_file, line_no FROM staged_payers WHERE reject IS NOT NULL
UNION ALL
  SELECT 'drugs' AS table_name, drug_id AS key_value, 'duplicate key' AS reason, source_file, line_no
  FROM raw_drugs QUALIFY row_number() OVER (PARTITION BY drug_id ORDER BY source_file, line_no) > 1
UNION ALL
  SELECT 'drugs', drug_id, reject, source_file, line_no FROM staged_drugs WHERE reject IS NOT NULL
UNION ALL
  SELECT 'prescribers' AS table_name, prescriber_id AS key_value, 'duplicate key' AS reason, source_file, line_no
  FROM raw_prescribers QUALIFY row_number() OVER (PARTITION BY prescriber_id ORDER BY source_file, line_no) > 1
UNION ALL
  SELECT 'prescribers', prescriber_id, reject, source_file, line_no FROM staged_prescribers WHERE reject IS NOT NULL
UNION ALL
  SELECT 'patients' AS table_name, patient_id AS key_value, 'duplicate key' AS reason, source_file, line_no
  FROM raw_patients QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY source_file, line_no) > 1
UNION ALL
  SELECT 'patients', patient_id, reject, source_file, line_no FROM staged_patients WHERE reject IS NOT NULL
UNION ALL
  SELECT 'claims' AS table_name, claim_id AS key_value, 'duplicate key' AS reason, source_file, line_no
  FROM raw_claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY source_file, line_no) > 1
UNION ALL
  SELECT 'claims', claim_id, reject, source_file, line_no FROM staged_claims WHERE reject IS NOT NULL
UNION ALL
  SELECT 'dispensing_events' AS table_name, dispense_id AS key_value, 'duplicate key' AS reason, source_file, line_no
  FROM raw_dispensing_events QUALIFY row_number() OVER (PARTITION BY dispense_id ORDER BY source_file, line_no) > 1
UNION ALL
  SELECT 'dispensing_events', dispense_id, reject, source_file, line_no FROM staged_dispensing_events WHERE reject IS NOT NULL
