SELECT denial_reason AS reason, count(*) AS count, (CAST(count(*) AS DOUBLE) * CAST(100.0 AS DOUBLE)) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share_pct
FROM sliced WHERE claim_status = 'Denied' AND denial_reason IS NOT NULL GROUP BY 1 ORDER BY count DESC
