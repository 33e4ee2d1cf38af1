-- Cleansed tables over the raw extracts (registered as views under their own names), as common
-- table expressions: null markers, keep-first per key in file order, parsing, repairs and reject labels.
raw_payers AS (
  SELECT
    CASE WHEN payer_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payer_id END AS payer_id,
    CASE WHEN payer_name IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payer_name END AS payer_name,
    CASE WHEN payer_type IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payer_type END AS payer_type,
    source_file, line_no
  FROM payers
),
first_payers AS (
  SELECT * FROM raw_payers
  QUALIFY row_number() OVER (PARTITION BY payer_id ORDER BY source_file, line_no) = 1
),
raw_drugs AS (
  SELECT
    CASE WHEN drug_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE drug_id END AS drug_id,
    CASE WHEN brand_name IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE brand_name END AS brand_name,
    CASE WHEN generic_name IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE generic_name END AS generic_name,
    CASE WHEN therapy_area IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE therapy_area END AS therapy_area,
    CASE WHEN manufacturer IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE manufacturer END AS manufacturer,
    CASE WHEN avg_monthly_cost_usd IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE avg_monthly_cost_usd END AS avg_monthly_cost_usd,
    source_file, line_no
  FROM drugs
),
first_drugs AS (
  SELECT * FROM raw_drugs
  QUALIFY row_number() OVER (PARTITION BY drug_id ORDER BY source_file, line_no) = 1
),
raw_prescribers AS (
  SELECT
    CASE WHEN prescriber_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE prescriber_id END AS prescriber_id,
    CASE WHEN specialty IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE specialty END AS specialty,
    CASE WHEN state IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE state END AS state,
    CASE WHEN npi IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE npi END AS npi,
    source_file, line_no
  FROM prescribers
),
first_prescribers AS (
  SELECT * FROM raw_prescribers
  QUALIFY row_number() OVER (PARTITION BY prescriber_id ORDER BY source_file, line_no) = 1
),
raw_patients AS (
  SELECT
    CASE WHEN patient_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE patient_id END AS patient_id,
    CASE WHEN gender IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE gender END AS gender,
    CASE WHEN age IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE age END AS age,
    CASE WHEN state IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE state END AS state,
    CASE WHEN insurance_type IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE insurance_type END AS insurance_type,
    CASE WHEN enrollment_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE enrollment_date END AS enrollment_date,
    source_file, line_no
  FROM patients
),
first_patients AS (
  SELECT * FROM raw_patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY source_file, line_no) = 1
),
raw_claims AS (
  SELECT
    CASE WHEN claim_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE claim_id END AS claim_id,
    CASE WHEN patient_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE patient_id END AS patient_id,
    CASE WHEN drug_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE drug_id END AS drug_id,
    CASE WHEN prescriber_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE prescriber_id END AS prescriber_id,
    CASE WHEN payer_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payer_id END AS payer_id,
    CASE WHEN service_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE service_date END AS service_date,
    CASE WHEN claim_status IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE claim_status END AS claim_status,
    CASE WHEN billed_amount_usd IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE billed_amount_usd END AS billed_amount_usd,
    CASE WHEN paid_amount_usd IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE paid_amount_usd END AS paid_amount_usd,
    CASE WHEN patient_copay_usd IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE patient_copay_usd END AS patient_copay_usd,
    CASE WHEN diagnosis_code IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE diagnosis_code END AS diagnosis_code,
    CASE WHEN denial_reason IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE denial_reason END AS denial_reason,
    CASE WHEN days_supply IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE days_supply END AS days_supply,
    CASE WHEN quantity_dispensed IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE quantity_dispensed END AS quantity_dispensed,
    source_file, line_no, received_at
  FROM claims
),
first_claims AS (
  SELECT * FROM raw_claims
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY source_file, line_no) = 1
),
raw_dispensing_events AS (
  SELECT
    CASE WHEN dispense_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dispense_id END AS dispense_id,
    CASE WHEN claim_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE claim_id END AS claim_id,
    CASE WHEN dispense_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dispense_date END AS dispense_date,
    CASE WHEN ship_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ship_date END AS ship_date,
    CASE WHEN delivery_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE delivery_date END AS delivery_date,
    CASE WHEN delivery_method IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE delivery_method END AS delivery_method,
    CASE WHEN pharmacist_notes IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE pharmacist_notes END AS pharmacist_notes,
    CASE WHEN refill_number IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE refill_number END AS refill_number,
    CASE WHEN days_to_ship IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE days_to_ship END AS days_to_ship,
    CASE WHEN days_to_deliver IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE days_to_deliver END AS days_to_deliver,
    source_file, line_no, received_at
  FROM dispensing_events
),
first_dispensing_events AS (
  SELECT * FROM raw_dispensing_events
  QUALIFY row_number() OVER (PARTITION BY dispense_id ORDER BY source_file, line_no) = 1
),
raw_claims_delta AS (
  SELECT
    CASE WHEN claim_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE claim_id END AS claim_id,
    CASE WHEN patient_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE patient_id END AS patient_id,
    CASE WHEN drug_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE drug_id END AS drug_id,
    CASE WHEN prescriber_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE prescriber_id END AS prescriber_id,
    CASE WHEN payer_id IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payer_id END AS payer_id,
    CASE WHEN service_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE service_date END AS service_date,
    CASE WHEN claim_status IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE claim_status END AS claim_status,
    CASE WHEN billed_amount_usd IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE billed_amount_usd END AS billed_amount_usd,
    CASE WHEN paid_amount_usd IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE paid_amount_usd END AS paid_amount_usd,
    CASE WHEN patient_copay_usd IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE patient_copay_usd END AS patient_copay_usd,
    CASE WHEN diagnosis_code IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE diagnosis_code END AS diagnosis_code,
    CASE WHEN denial_reason IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE denial_reason END AS denial_reason,
    CASE WHEN days_supply IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE days_supply END AS days_supply,
    CASE WHEN quantity_dispensed IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE quantity_dispensed END AS quantity_dispensed,
    source_file, line_no, received_at
  FROM claims_delta
),
first_claims_delta AS (
  SELECT * FROM raw_claims_delta
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY source_file, line_no) = 1
),
staged_payers AS (
  SELECT payer_id, regexp_replace(payer_name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS payer_name,
    CASE WHEN regexp_replace(payer_type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('Commercial', 'Government', 'Managed Medicaid') THEN regexp_replace(payer_type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE 'Commercial' END AS payer_type,
    source_file, line_no,
    CASE WHEN payer_id IS NULL THEN 'payers: missing payer_id' END AS reject
  FROM first_payers
),
staged_drugs AS (
  SELECT drug_id, brand_name, generic_name, therapy_area, manufacturer,
    CASE WHEN regexp_full_match(avg_monthly_cost_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(avg_monthly_cost_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS avg_monthly_cost_usd,
    CAST(4 AS SMALLINT) AS formulary_tier, TRUE AS requires_prior_auth,
    coalesce(brand_name IN ('Humira', 'Enbrel', 'Stelara'), FALSE) AS is_cold_chain,
    source_file, line_no, avg_monthly_cost_usd AS raw_avg_monthly_cost_usd,
    CASE WHEN drug_id IS NULL THEN 'drugs: missing drug_id'
         WHEN CASE WHEN regexp_full_match(avg_monthly_cost_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(avg_monthly_cost_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END <= 0 THEN 'drugs: invalid cost' END AS reject
  FROM first_drugs
),
staged_prescribers AS (
  SELECT prescriber_id,
    CASE WHEN length(regexp_replace(npi, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) < 10 THEN lpad(regexp_replace(npi, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 10, '0') ELSE regexp_replace(npi, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS npi,
    regexp_replace(specialty, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS specialty, upper(regexp_replace(state, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS state, TRUE AS is_active,
    source_file, line_no, CAST(NULL AS VARCHAR) AS reject
  FROM first_prescribers
),
staged_patients AS (
  SELECT patient_id, regexp_replace(gender, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS gender,
    CASE WHEN regexp_full_match(age, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(age, '^([+-]?[0-9]+)', 1) AS SMALLINT) END AS age,
    upper(regexp_replace(state, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS state, regexp_replace(insurance_type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS insurance_type,
    CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(enrollment_date AS DATE) END AS enrollment_date, TRUE AS is_active,
    source_file, line_no, age AS raw_age,
    CASE WHEN regexp_replace(gender, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(gender, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN ('M', 'F', 'Other') THEN 'patients: invalid gender'
         WHEN regexp_replace(insurance_type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(insurance_type, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN ('Commercial', 'Medicare', 'Medicaid') THEN 'patients: invalid insurance type' END AS reject
  FROM first_patients
),
staged_claims AS (
  SELECT claim_id, patient_id, drug_id, prescriber_id, payer_id,
    CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(service_date AS DATE) END AS service_date,
    regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS claim_status,
    CASE WHEN regexp_full_match(billed_amount_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(billed_amount_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS billed_amount_usd,
    CASE WHEN regexp_full_match(paid_amount_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(paid_amount_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS paid_amount_usd,
    CASE WHEN regexp_full_match(patient_copay_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(patient_copay_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS patient_copay_usd,
    diagnosis_code,
    CASE WHEN regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'Denied' AND denial_reason IS NULL THEN 'Unspecified' ELSE denial_reason END AS denial_reason,
    CASE WHEN (CASE WHEN regexp_full_match(days_supply, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(days_supply, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(30 AS SMALLINT) END) IN (30, 60, 90) THEN (CASE WHEN regexp_full_match(days_supply, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(days_supply, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(30 AS SMALLINT) END) ELSE CAST(30 AS SMALLINT) END AS days_supply,
    CASE WHEN regexp_full_match(quantity_dispensed, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(quantity_dispensed, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(1 AS SMALLINT) END AS quantity_dispensed,
    source_file, line_no, received_at,
    billed_amount_usd AS raw_billed_amount_usd, paid_amount_usd AS raw_paid_amount_usd,
    patient_copay_usd AS raw_patient_copay_usd, days_supply AS raw_days_supply,
    quantity_dispensed AS raw_quantity_dispensed,
    CASE WHEN regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN ('Approved', 'Denied', 'Pending', 'Reversed') THEN 'claims: invalid status' END AS reject
  FROM first_claims
),
staged_claims_delta AS (
  SELECT claim_id, patient_id, drug_id, prescriber_id, payer_id,
    CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(service_date AS DATE) END AS service_date,
    regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS claim_status,
    CASE WHEN regexp_full_match(billed_amount_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(billed_amount_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS billed_amount_usd,
    CASE WHEN regexp_full_match(paid_amount_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(paid_amount_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS paid_amount_usd,
    CASE WHEN regexp_full_match(patient_copay_usd, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(patient_copay_usd AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS patient_copay_usd,
    diagnosis_code,
    CASE WHEN regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'Denied' AND denial_reason IS NULL THEN 'Unspecified' ELSE denial_reason END AS denial_reason,
    CASE WHEN (CASE WHEN regexp_full_match(days_supply, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(days_supply, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(30 AS SMALLINT) END) IN (30, 60, 90) THEN (CASE WHEN regexp_full_match(days_supply, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(days_supply, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(30 AS SMALLINT) END) ELSE CAST(30 AS SMALLINT) END AS days_supply,
    CASE WHEN regexp_full_match(quantity_dispensed, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(quantity_dispensed, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(1 AS SMALLINT) END AS quantity_dispensed,
    source_file, line_no, received_at,
    billed_amount_usd AS raw_billed_amount_usd, paid_amount_usd AS raw_paid_amount_usd,
    patient_copay_usd AS raw_patient_copay_usd, days_supply AS raw_days_supply,
    quantity_dispensed AS raw_quantity_dispensed,
    CASE WHEN regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(claim_status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN ('Approved', 'Denied', 'Pending', 'Reversed') THEN 'claims: invalid status' END AS reject
  FROM first_claims_delta
),
staged_dispensing_events AS (
  SELECT dispense_id, claim_id,
    CASE WHEN regexp_full_match(dispense_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dispense_date AS DATE) END AS dispense_date, CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ship_date AS DATE) END AS ship_date, CASE WHEN regexp_full_match(delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(delivery_date AS DATE) END AS delivery_date,
    delivery_method, pharmacist_notes,
    CASE WHEN regexp_full_match(refill_number, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(refill_number, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(0 AS SMALLINT) END AS refill_number, CASE WHEN regexp_full_match(days_to_ship, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(days_to_ship, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(0 AS SMALLINT) END AS days_to_ship, CASE WHEN regexp_full_match(days_to_deliver, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(days_to_deliver, '^([+-]?[0-9]+)', 1) AS SMALLINT) ELSE CAST(0 AS SMALLINT) END AS days_to_deliver,
    source_file, line_no, received_at,
    refill_number AS raw_refill_number, days_to_ship AS raw_days_to_ship, days_to_deliver AS raw_days_to_deliver,
    CAST(NULL AS VARCHAR) AS reject
  FROM first_dispensing_events
),
clean_payers AS (
  SELECT payer_id, payer_name, payer_type FROM staged_payers WHERE reject IS NULL
),
clean_drugs AS (
  SELECT drug_id, brand_name, generic_name, therapy_area, manufacturer, avg_monthly_cost_usd, formulary_tier, requires_prior_auth, is_cold_chain FROM staged_drugs WHERE reject IS NULL
),
clean_prescribers AS (
  SELECT prescriber_id, npi, specialty, state, is_active FROM staged_prescribers WHERE reject IS NULL
),
clean_patients AS (
  SELECT patient_id, gender, age, state, insurance_type, enrollment_date, is_active FROM staged_patients WHERE reject IS NULL
),
clean_claims AS (
  SELECT claim_id, patient_id, drug_id, prescriber_id, payer_id, service_date, claim_status, billed_amount_usd, paid_amount_usd, patient_copay_usd, diagnosis_code, denial_reason, days_supply, quantity_dispensed FROM staged_claims WHERE reject IS NULL
),
clean_dispensing_events AS (
  SELECT dispense_id, claim_id, dispense_date, ship_date, delivery_date, delivery_method, pharmacist_notes, refill_number, days_to_ship, days_to_deliver FROM staged_dispensing_events WHERE reject IS NULL
),
clean_claims_delta AS (
  SELECT claim_id, patient_id, drug_id, prescriber_id, payer_id, service_date, claim_status, billed_amount_usd, paid_amount_usd, patient_copay_usd, diagnosis_code, denial_reason, days_supply, quantity_dispensed FROM staged_claims_delta WHERE reject IS NULL
),
wide AS (
  SELECT c.*, d.brand_name, d.generic_name, d.therapy_area, d.manufacturer, d.avg_monthly_cost_usd, d.formulary_tier,
    d.requires_prior_auth, d.is_cold_chain, p.gender, p.age, p.state, p.insurance_type, p.enrollment_date, p.is_active,
    y.payer_name, y.payer_type, r.npi, r.specialty, r.state AS state_pr, r.is_active AS is_active_pr,
    CAST(date_trunc('month', c.service_date) AS DATE) AS month, CAST(date_trunc('quarter', c.service_date) AS DATE) AS quarter,
    CAST(year(c.service_date) AS INTEGER) AS year
  FROM clean_claims c
  LEFT JOIN clean_drugs d ON c.drug_id = d.drug_id
  LEFT JOIN clean_patients p ON c.patient_id = p.patient_id
  LEFT JOIN clean_payers y ON c.payer_id = y.payer_id
  LEFT JOIN clean_prescribers r ON c.prescriber_id = r.prescriber_id
),
sliced AS (
  SELECT * FROM wide
  WHERE year IS NOT NULL AND therapy_area IS NOT NULL AND payer_type IS NOT NULL
    AND claim_status IN ('Approved', 'Denied', 'Pending')
),
wide_dispensing AS (
  SELECT e.*, l.therapy_area, l.brand_name
  FROM clean_dispensing_events e
  LEFT JOIN (SELECT DISTINCT claim_id, therapy_area, brand_name FROM wide) l ON e.claim_id = l.claim_id
)
