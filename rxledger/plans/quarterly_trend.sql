SELECT year, quarter, total_claims, approved_claims, total_billed, total_paid,
  total_paid - lag(total_paid) OVER (ORDER BY year, quarter) AS qoq_spend_change
FROM (
  SELECT CAST(year(service_date) AS INTEGER) AS year, CAST(quarter(service_date) AS INTEGER) AS quarter, count(*) AS total_claims,
    CAST(count(*) FILTER (WHERE claim_status = 'Approved') AS BIGINT) AS approved_claims, sum(billed_amount_usd) AS total_billed,
    sum(paid_amount_usd) AS total_paid
  FROM clean_claims GROUP BY 1, 2
) ORDER BY year, quarter
