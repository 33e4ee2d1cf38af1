SELECT DISTINCT 'year' AS dimension, CAST(year AS VARCHAR) AS value FROM wide WHERE year IS NOT NULL
UNION ALL SELECT DISTINCT 'therapy_area', therapy_area FROM wide WHERE therapy_area IS NOT NULL
UNION ALL SELECT DISTINCT 'payer_type', payer_type FROM wide WHERE payer_type IS NOT NULL
UNION ALL SELECT 'claim_status', s FROM (VALUES ('Approved'), ('Denied'), ('Pending')) v(s)
