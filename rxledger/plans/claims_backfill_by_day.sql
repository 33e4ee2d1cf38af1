WITH lines AS (
  SELECT *, CAST(received_at AS DATE) AS day FROM raw_claims WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id, CAST(received_at AS DATE) ORDER BY source_file, line_no) = 1
), kept AS (
  SELECT claim_id, patient_id, drug_id, prescriber_id, payer_id, CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(service_date AS DATE) END AS service_date,
    regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS claim_status, CASE WHEN regexp_full_match(billed_amount_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(billed_amount_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS billed_amount_usd,
    CASE WHEN regexp_full_match(paid_amount_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(paid_amount_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS paid_amount_usd, CASE WHEN regexp_full_match(patient_copay_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(patient_copay_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS patient_copay_usd, diagnosis_code,
    CASE WHEN regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'Denied' AND denial_reason IS NULL THEN 'Unspecified' ELSE denial_reason END AS denial_reason,
    CASE WHEN (CASE WHEN regexp_full_match(days_supply, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(days_supply, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(30 AS SMALLINT) END) IN (30, 60, 90) THEN (CASE WHEN regexp_full_match(days_supply, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(days_supply, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(30 AS SMALLINT) END) ELSE CAST(30 AS SMALLINT) END AS days_supply,
    CASE WHEN regexp_full_match(quantity_dispensed, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(quantity_dispensed, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(1 AS SMALLINT) END AS quantity_dispensed, day
  FROM lines WHERE regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('Approved', 'Denied', 'Pending', 'Reversed')
)
SELECT claim_id, patient_id, drug_id, prescriber_id, payer_id, service_date, claim_status, billed_amount_usd, paid_amount_usd,
  patient_copay_usd, diagnosis_code, denial_reason, days_supply, quantity_dispensed,
  min(day) OVER (PARTITION BY claim_id) AS first_loaded, day AS last_loaded
FROM kept QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY day DESC) = 1
