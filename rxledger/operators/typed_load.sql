SELECT claim_id, patient_id, drug_id, prescriber_id, payer_id, CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(service_date AS DATE) END AS service_date, claim_status,
  CASE WHEN regexp_full_match(billed_amount_usd, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(billed_amount_usd AS DECIMAL(10,2)) END AS billed_amount_usd, CASE WHEN regexp_full_match(paid_amount_usd, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(paid_amount_usd AS DECIMAL(10,2)) END AS paid_amount_usd, CASE WHEN regexp_full_match(patient_copay_usd, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(patient_copay_usd AS DECIMAL(10,2)) END AS patient_copay_usd,
  diagnosis_code, denial_reason,
  CASE WHEN regexp_full_match(days_supply, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(days_supply, '^([0-9]+)', 1) AS SMALLINT) END AS days_supply, CASE WHEN regexp_full_match(quantity_dispensed, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(quantity_dispensed, '^([0-9]+)', 1) AS SMALLINT) END AS quantity_dispensed,
  source_file, line_no
FROM raw_claims
