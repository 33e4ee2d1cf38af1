SELECT delivery_method AS method, count(*) AS count, (CAST(count(*) AS DOUBLE) * CAST(100.0 AS DOUBLE)) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share_pct
FROM wide_dispensing WHERE delivery_method IS NOT NULL GROUP BY 1 ORDER BY count DESC
