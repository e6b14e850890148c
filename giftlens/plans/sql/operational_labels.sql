-- Account-credit, next-gift optional rate and gift-card labels after 2025-01-01.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
n AS (SELECT donor_id, optional_donation_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY payment_date, gift_id) AS rn FROM f) WHERE rn = 1),
a AS (
  SELECT donor_id, max(CASE WHEN dd < 90 AND account_credit_amount > 0 THEN 1 ELSE 0 END) AS cr,
    max(CASE WHEN dd < 365 AND gift_card_purchase = 1 THEN 1 ELSE 0 END) AS gc
  FROM f GROUP BY donor_id)
SELECT u.donor_id, CAST(coalesce(cr, 0) AS INTEGER) AS label_will_use_account_credit_next_90d,
  coalesce(n.optional_donation_rate, 0.0) AS label_optional_donation_rate_on_next_gift,
  CAST(coalesce(gc, 0) AS INTEGER) AS label_will_make_gift_card_purchase_next_12m
FROM u LEFT JOIN a ON a.donor_id = u.donor_id LEFT JOIN n ON n.donor_id = u.donor_id
