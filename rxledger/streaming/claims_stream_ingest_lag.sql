SELECT table_name, batch_date, files, lines, newest_received_at, CAST(ceil((epoch_us(newest_received_at) - epoch_us(earliest)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM (
  SELECT table_name, CAST(landed_at AS DATE) AS batch_date, count(DISTINCT source_file) AS files, count(*) AS lines,
    max(max(received_at)) OVER (PARTITION BY table_name ORDER BY CAST(landed_at AS DATE)) AS newest_received_at, min(received_at) AS earliest
  FROM (
    SELECT DISTINCT 'claims' AS table_name, source_file, line_no, received_at FROM claims
    UNION ALL SELECT DISTINCT 'dispensing_events', source_file, line_no, received_at FROM dispensing_events
  ) AS arrived JOIN feed_landings ON file_name = source_file
  GROUP BY table_name, CAST(landed_at AS DATE)
) AS days
