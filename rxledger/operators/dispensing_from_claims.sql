SELECT 'DSP' || lpad(CAST(row_number() OVER (ORDER BY claim_id) AS VARCHAR), 9, '0') AS dispense_id, claim_id,
  service_date AS dispense_date, service_date + CAST(1 + n % 5 AS INTEGER) AS ship_date,
  service_date + CAST(1 + n % 5 AS INTEGER) + CAST(1 + n % 4 AS INTEGER) AS delivery_date,
  ['Mail Order', 'Specialty Pharmacy', 'In-Office', 'Hub Dispense'][CAST(n % 4 AS INTEGER) + 1] AS delivery_method,
  CAST(NULL AS VARCHAR) AS pharmacist_notes, CAST(n % 6 AS SMALLINT) AS refill_number,
  CAST((service_date + CAST(1 + n % 5 AS INTEGER)) - service_date AS SMALLINT) AS days_to_ship,
  CAST((service_date + CAST(1 + n % 5 AS INTEGER) + CAST(1 + n % 4 AS INTEGER)) - service_date AS SMALLINT) AS days_to_deliver
FROM (SELECT claim_id, service_date, TRY_CAST(substr(claim_id, 4) AS BIGINT) AS n FROM clean_claims
      WHERE claim_status = 'Approved' AND claim_id IS NOT NULL)
