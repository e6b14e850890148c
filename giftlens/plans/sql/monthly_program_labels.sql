-- Monthly-program labels at 2025-01-01 on the donor universe (UTC dates).
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
s AS (SELECT donor_id, CAST(timezone('UTC', joined_at) AS DATE) AS j, CAST(timezone('UTC', retired_at) AS DATE) AS r FROM subscriptions),
sa AS (
  SELECT donor_id,
    max(CASE WHEN j <= DATE '2025-01-01' AND (r IS NULL OR r > DATE '2025-01-01') THEN 1 ELSE 0 END) AS act,
    max(CASE WHEN j > DATE '2025-01-01' AND j < DATE '2025-01-01' + INTERVAL 90 DAY THEN 1 ELSE 0 END) AS s90,
    max(CASE WHEN j > DATE '2025-01-01' AND j < DATE '2025-01-01' + INTERVAL 365 DAY THEN 1 ELSE 0 END) AS s365,
    max(CASE WHEN j <= DATE '2025-01-01' AND (r IS NULL OR r > DATE '2025-01-01') AND r >= DATE '2025-01-01' AND r < DATE '2025-01-01' + INTERVAL 180 DAY THEN 1 ELSE 0 END) AS churn
  FROM s GROUP BY donor_id),
c AS (
  SELECT sb.donor_id, CAST(timezone('UTC', r.created_at) AS DATE) AS d, CAST(r.amount AS DOUBLE) AS amt
  FROM recurring_charges r JOIN subscriptions sb ON sb.subscription_id = r.subscription_id WHERE r.event_type IN (0, 1) AND r.amount IS NOT NULL),
ca AS (
  SELECT donor_id,
    sum(amt) FILTER (WHERE d >= DATE '2025-01-01' AND d < DATE '2025-01-01' + INTERVAL 180 DAY) AS nxt,
    median(amt) FILTER (WHERE d >= DATE '2025-01-01' AND d < DATE '2025-01-01' + INTERVAL 180 DAY) AS mn,
    median(amt) FILTER (WHERE d >= DATE '2025-01-01' - INTERVAL 180 DAY AND d < DATE '2025-01-01') AS mp
  FROM c GROUP BY donor_id)
SELECT u.donor_id,
  CAST(CASE WHEN coalesce(act, 0) = 0 AND s90 = 1 THEN 1 ELSE 0 END AS INTEGER) AS label_will_start_monthly_next_90d,
  CAST(CASE WHEN coalesce(act, 0) = 0 AND s365 = 1 THEN 1 ELSE 0 END AS INTEGER) AS label_will_start_monthly_next_365d,
  CAST(coalesce(churn, 0) AS INTEGER) AS label_will_churn_monthly_next_6m,
  CAST(CASE WHEN mn > mp THEN 1 ELSE 0 END AS INTEGER) AS label_will_upgrade_monthly_next_6m,
  CAST(CASE WHEN mn < mp THEN 1 ELSE 0 END AS INTEGER) AS label_will_downgrade_monthly_next_6m,
  coalesce(nxt, 0.0) AS label_monthly_amt_next_6m
FROM u LEFT JOIN sa ON sa.donor_id = u.donor_id LEFT JOIN ca ON ca.donor_id = u.donor_id
