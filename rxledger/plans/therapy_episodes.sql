SELECT patient_id, drug_id, min(day) AS start_date, max(day) AS end_date, CAST(sum(begun) AS BIGINT) AS claims, count(*) AS covered_days
FROM (SELECT *, sum(CASE WHEN day - before > 31 THEN 1 ELSE 0 END) OVER (PARTITION BY patient_id, drug_id ORDER BY day) AS episode
  FROM (SELECT *, lag(day) OVER (PARTITION BY patient_id, drug_id ORDER BY day) AS before
    FROM (SELECT patient_id, drug_id, day, count(*) FILTER (WHERE day = service_date) AS begun
      FROM (SELECT patient_id, drug_id, service_date, service_date + CAST(unnest(range(days_supply)) AS INTEGER) AS day
        FROM clean_claims WHERE claim_status = 'Approved' AND patient_id IS NOT NULL AND drug_id IS NOT NULL AND service_date IS NOT NULL)
      GROUP BY 1, 2, 3)))
GROUP BY patient_id, drug_id, episode
