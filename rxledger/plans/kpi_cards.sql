SELECT count(*) AS total, CAST(count(*) FILTER (WHERE claim_status = 'Approved') AS BIGINT) AS approved,
  CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE (CAST(count(*) FILTER (WHERE claim_status = 'Approved') AS DOUBLE) * CAST(100.0 AS DOUBLE)) / CAST(count(*) AS DOUBLE) END AS approval_rate,
  coalesce(sum(billed_amount_usd), 0) AS total_billed, coalesce(sum(paid_amount_usd), 0) AS total_paid
FROM sliced
