-- Monthly-program charge value before 2025-01-01 and its size relative to project giving.
WITH ch AS (
  SELECT s.donor_id, CAST(timezone('UTC', r.created_at) AS DATE) AS d, CAST(r.amount AS DOUBLE) AS amount
  FROM recurring_charges r JOIN subscriptions s ON s.subscription_id = r.subscription_id
  WHERE r.event_type IN (0, 1) AND r.amount IS NOT NULL),
m AS (
  SELECT donor_id, sum(amount) AS life, median(amount) AS med, coalesce(sum(amount) FILTER (WHERE d >= DATE '2024-01-01'), 0.0) AS m12
  FROM ch WHERE d < DATE '2025-01-01' GROUP BY donor_id),
p AS (
  SELECT donor_id, sum(payment_amount) AS life, coalesce(sum(payment_amount) FILTER (WHERE payment_date >= DATE '2024-01-01'), 0.0) AS m12
  FROM gift_records WHERE payment_date < DATE '2025-01-01' GROUP BY donor_id)
SELECT m.donor_id, m.life AS monthly_lifetime_amount, m.med AS monthly_median_gift_amount, m.m12 AS monthly_amount_12m,
  m.life / (coalesce(p.life, 0) + 1e-6) AS pct_amount_monthly_lifetime,
  m.m12 / (coalesce(p.m12, 0) + 1e-6) AS pct_amount_monthly_12m
FROM m LEFT JOIN p ON p.donor_id = m.donor_id
