SELECT month, payer_id, lines, late_lines, (CASE WHEN (lines) = 0 THEN NULL ELSE (sign((10000 * CAST(late_lines AS HUGEINT))) * sign(CAST(lines AS HUGEINT)) * ((2 * abs((10000 * CAST(late_lines AS HUGEINT))) + abs(CAST(lines AS HUGEINT))) // (2 * abs(CAST(lines AS HUGEINT))))) / 100.0 END) AS late_pct FROM (
  SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(service_date AS DATE) END) AS DATE) AS month, payer_id, count(*) AS lines,
    CAST(count(*) FILTER (WHERE CAST(received_at AS DATE) - CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(service_date AS DATE) END > 30) AS BIGINT) AS late_lines
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM claims) GROUP BY 1, 2
)
