SELECT insurance_type, count(DISTINCT patient_id) AS patients FROM sliced WHERE insurance_type IS NOT NULL GROUP BY 1 ORDER BY patients DESC
