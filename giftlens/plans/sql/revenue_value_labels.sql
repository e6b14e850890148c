-- Next-year revenue labels at 2025-01-01 on the donor universe.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
a AS (
  SELECT donor_id, sum(payment_amount) AS proj, sum(green_payment_amount) AS green, max(payment_amount) AS mx
  FROM f WHERE dd < 365 GROUP BY donor_id),
pr AS (
  SELECT donor_id, sum(payment_amount) AS prior FROM gift_records
  WHERE payment_date >= DATE '2025-01-01' - INTERVAL 365 DAY AND payment_date < DATE '2025-01-01' GROUP BY donor_id),
m AS (
  SELECT s.donor_id, CAST(sum(r.amount) AS DOUBLE) AS mon FROM recurring_charges r JOIN subscriptions s ON s.subscription_id = r.subscription_id
  WHERE r.event_type IN (0, 1) AND CAST(timezone('UTC', r.created_at) AS DATE) >= DATE '2025-01-01'
    AND CAST(timezone('UTC', r.created_at) AS DATE) < DATE '2025-01-01' + INTERVAL 365 DAY GROUP BY s.donor_id),
j AS (
  SELECT u.donor_id, coalesce(green, 0.0) AS green, coalesce(proj, 0.0) AS proj, coalesce(mon, 0.0) AS mon, coalesce(mx, 0.0) AS mx,
    coalesce(prior, 0.0) AS prior
  FROM u LEFT JOIN a ON a.donor_id = u.donor_id LEFT JOIN pr ON pr.donor_id = u.donor_id LEFT JOIN m ON m.donor_id = u.donor_id)
SELECT donor_id, green AS label_green_revenue_next_365d, proj AS label_project_revenue_next_365d, mon AS label_monthly_revenue_next_365d,
  proj + mon AS label_grand_revenue_next_365d, mx AS label_max_single_gift_next_365d,
  CASE WHEN prior > 0 THEN proj / prior ELSE 1.0 END AS label_revenue_growth_ratio_next_year,
  CAST(CASE WHEN proj + mon >= 1000 THEN 1 ELSE 0 END AS INTEGER) AS label_will_cross_midlevel_threshold_next_12m,
  CAST(CASE WHEN proj + mon >= 10000 THEN 1 ELSE 0 END AS INTEGER) AS label_will_cross_tiptop_threshold_next_12m
FROM j
