SELECT CAST(date_trunc('month', c.service_date) AS DATE) AS month, d.therapy_area, count(*) AS claims,
  count(*) FILTER (WHERE c.claim_status = 'Approved') AS approved,
  count(*) FILTER (WHERE c.claim_status = 'Approved' AND c.claim_id IN (SELECT claim_id FROM clean_dispensing_events WHERE claim_id IS NOT NULL)) AS dispensed,
  count(*) FILTER (WHERE c.claim_status = 'Approved' AND c.claim_id IN (SELECT claim_id FROM clean_dispensing_events WHERE claim_id IS NOT NULL AND ship_date IS NOT NULL)) AS shipped,
  count(*) FILTER (WHERE c.claim_status = 'Approved' AND c.claim_id IN (SELECT claim_id FROM clean_dispensing_events WHERE claim_id IS NOT NULL AND ship_date IS NOT NULL AND delivery_date IS NOT NULL)) AS delivered
FROM clean_claims c LEFT JOIN clean_drugs d ON c.drug_id = d.drug_id GROUP BY 1, 2
