SELECT npi, count(*) OVER (PARTITION BY npi) AS prescribers, prescriber_id
FROM clean_prescribers WHERE npi IS NOT NULL QUALIFY count(*) OVER (PARTITION BY npi) > 1
