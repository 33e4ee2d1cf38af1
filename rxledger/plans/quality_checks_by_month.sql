SELECT month, 'Claims with missing diagnosis code' AS "check", CAST(count(*) FILTER (WHERE diagnosis_code IS NULL) AS BIGINT) AS issues_found FROM wide WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT month, 'Approved claims with $0 paid' AS "check", CAST(count(*) FILTER (WHERE claim_status = 'Approved' AND paid_amount_usd = 0) AS BIGINT) AS issues_found FROM wide WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT month, 'Paid amount exceeds billed' AS "check", CAST(count(*) FILTER (WHERE paid_amount_usd > billed_amount_usd) AS BIGINT) AS issues_found FROM wide WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT month, 'Missing denial reason on denials' AS "check", CAST(count(*) FILTER (WHERE claim_status = 'Denied' AND denial_reason IS NULL) AS BIGINT) AS issues_found FROM wide WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT month, 'Patients with missing state' AS "check", CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS issues_found FROM wide WHERE month IS NOT NULL GROUP BY month
