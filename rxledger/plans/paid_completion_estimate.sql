WITH paid AS (
  SELECT CAST(date_trunc('month', service_date) AS DATE) AS month, greatest(datediff('month', service_date, CAST(received_at AS DATE)), 0) AS delay,
    datediff('month', service_date, DATE '2024-12-01') AS age, coalesce(paid_amount_usd, 0) AS amount
  FROM staged_claims WHERE reject IS NULL AND service_date < DATE '2025-01-01' AND received_at < TIMESTAMP '2025-01-01'),
grown AS (
  SELECT m.month, m.age, d.delay, coalesce(sum(p.amount) FILTER (WHERE p.delay <= d.delay), 0) AS so_far
  FROM (SELECT DISTINCT month, age FROM paid) m JOIN (SELECT unnest(range(1200)) AS delay) d ON d.delay <= m.age JOIN paid p ON p.month = m.month
  GROUP BY ALL),
factors AS (
  SELECT a.delay, CASE WHEN sum(a.so_far) = 0 THEN 1 ELSE CAST(sum(b.so_far) AS DOUBLE) / CAST(sum(a.so_far) AS DOUBLE) END AS factor
  FROM grown a JOIN grown b ON b.month = a.month AND b.delay = a.delay + 1 GROUP BY a.delay)
SELECT month, so_far AS paid_so_far, CAST(so_far AS DOUBLE) * coalesce((SELECT product(factor) FROM factors f WHERE f.delay >= g.age), 1) AS expected_paid
FROM grown g WHERE delay = age
