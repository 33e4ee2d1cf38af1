SELECT 'Claims with missing diagnosis code' AS "check", CAST(count(*) FILTER (WHERE diagnosis_code IS NULL) AS BIGINT) AS issues_found, CASE WHEN count(*) FILTER (WHERE diagnosis_code IS NULL) = 0 THEN 'Pass' ELSE 'Review' END AS status FROM wide
UNION ALL SELECT 'Approved claims with $0 paid' AS "check", CAST(count(*) FILTER (WHERE claim_status = 'Approved' AND paid_amount_usd = 0) AS BIGINT) AS issues_found, CASE WHEN count(*) FILTER (WHERE claim_status = 'Approved' AND paid_amount_usd = 0) = 0 THEN 'Pass' ELSE 'Review' END AS status FROM wide
UNION ALL SELECT 'Paid amount exceeds billed' AS "check", CAST(count(*) FILTER (WHERE paid_amount_usd > billed_amount_usd) AS BIGINT) AS issues_found, CASE WHEN count(*) FILTER (WHERE paid_amount_usd > billed_amount_usd) = 0 THEN 'Pass' ELSE 'Review' END AS status FROM wide
UNION ALL SELECT 'Missing denial reason on denials' AS "check", CAST(count(*) FILTER (WHERE claim_status = 'Denied' AND denial_reason IS NULL) AS BIGINT) AS issues_found, CASE WHEN count(*) FILTER (WHERE claim_status = 'Denied' AND denial_reason IS NULL) = 0 THEN 'Pass' ELSE 'Review' END AS status FROM wide
UNION ALL SELECT 'Patients with missing state' AS "check", CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS issues_found, CASE WHEN count(*) FILTER (WHERE state IS NULL) = 0 THEN 'Pass' ELSE 'Review' END AS status FROM wide
