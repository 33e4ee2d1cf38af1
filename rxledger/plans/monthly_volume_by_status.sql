SELECT month, claim_status, count(*) AS count FROM sliced WHERE month IS NOT NULL GROUP BY 1, 2
