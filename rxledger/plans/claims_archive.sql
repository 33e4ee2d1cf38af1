SELECT table_name, year(service_date) AS service_year, count(*) FILTER (WHERE service_date < DATE '2022-01-01') AS rows_archived,
  count(*) FILTER (WHERE service_date IS NULL OR service_date >= DATE '2022-01-01') AS rows_kept
FROM (SELECT 'claims' AS table_name, service_date FROM clean_claims
  UNION ALL SELECT 'dispensing_events', c.service_date FROM clean_dispensing_events e LEFT JOIN clean_claims c USING (claim_id))
GROUP BY ALL
