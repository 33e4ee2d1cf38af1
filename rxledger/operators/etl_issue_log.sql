SELECT reject AS "check", count(*) AS issue_count FROM (
  SELECT reject FROM staged_payers UNION ALL SELECT reject FROM staged_drugs UNION ALL SELECT reject FROM staged_patients
  UNION ALL SELECT reject FROM staged_claims
) WHERE reject IS NOT NULL GROUP BY reject
