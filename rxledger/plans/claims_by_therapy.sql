SELECT therapy_area, count(*) AS claims, (CAST(count(*) AS DOUBLE) * CAST(100.0 AS DOUBLE)) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share_pct
FROM sliced WHERE therapy_area IS NOT NULL GROUP BY 1 ORDER BY claims DESC
