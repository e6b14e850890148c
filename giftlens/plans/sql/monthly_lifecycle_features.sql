-- Monthly-program status at 2025-01-01 (UTC dates).
WITH s AS (
  SELECT donor_id, CAST(timezone('UTC', joined_at) AS DATE) AS j, CAST(timezone('UTC', retired_at) AS DATE) AS r, longest_month_streak
  FROM subscriptions WHERE donor_id IS NOT NULL),
a AS (
  SELECT donor_id, min(j) AS j, min(r) AS r,
    max(CASE WHEN j <= DATE '2025-01-01' AND (r IS NULL OR r > DATE '2025-01-01') THEN 1 ELSE 0 END) AS cur,
    max(longest_month_streak) AS streak
  FROM s GROUP BY donor_id HAVING min(j) < DATE '2025-01-01'),
lc AS (
  SELECT s.donor_id, max(CAST(timezone('UTC', r.created_at) AS DATE)) AS d
  FROM recurring_charges r JOIN subscriptions s ON s.subscription_id = r.subscription_id
  WHERE r.event_type IN (0, 1) AND CAST(timezone('UTC', r.created_at) AS DATE) < DATE '2025-01-01' GROUP BY s.donor_id),
fg AS (SELECT donor_id, min(payment_date) AS f FROM gift_records WHERE payment_date < DATE '2025-01-01' GROUP BY donor_id)
SELECT a.donor_id, CAST(a.cur AS INTEGER) AS is_monthly_donor_current,
  CAST(12 * (year(CASE WHEN a.r <= DATE '2025-01-01' THEN a.r ELSE DATE '2025-01-01' END) - year(a.j))
       + month(CASE WHEN a.r <= DATE '2025-01-01' THEN a.r ELSE DATE '2025-01-01' END) - month(a.j) AS INTEGER) AS months_on_program,
  CAST(12 * (2025 - year(lc.d)) + 1 - month(lc.d) AS INTEGER) AS months_since_last_monthly_charge,
  CAST(a.streak AS BIGINT) AS monthly_longest_streak_months,
  CAST(CASE WHEN a.j < fg.f THEN 1 ELSE 0 END AS INTEGER) AS monthly_joined_before_first_project_gift
FROM a LEFT JOIN lc ON lc.donor_id = a.donor_id LEFT JOIN fg ON fg.donor_id = a.donor_id
