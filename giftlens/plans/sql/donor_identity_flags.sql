-- History flags, donor type and account-credit use at 2025-01-01.
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
g AS (
  SELECT donor_id, max(is_teacher) AS t, max(is_teacher_referred) AS r, max(subscribed_to_marketing_emails) AS s,
    max(major_gift_donor) AS mg, max(account_credit_balance) AS mb,
    arg_max(account_credit_balance, (payment_date, gift_id)) FILTER (WHERE account_credit_balance IS NOT NULL) AS bal
  FROM h GROUP BY donor_id),
m AS (SELECT DISTINCT donor_id FROM subscriptions WHERE joined_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND donor_id IS NOT NULL),
u AS (SELECT donor_id FROM g UNION SELECT donor_id FROM m)
SELECT u.donor_id,
  CAST(g.donor_id IS NOT NULL AS INTEGER) AS has_project_history,
  CAST(m.donor_id IS NOT NULL AS INTEGER) AS has_monthly_history,
  CAST(g.donor_id IS NULL AND m.donor_id IS NOT NULL AS INTEGER) AS is_monthly_only_donor,
  CAST(g.donor_id IS NOT NULL AND m.donor_id IS NULL AS INTEGER) AS is_project_only_donor,
  CAST(g.donor_id IS NOT NULL AND m.donor_id IS NOT NULL AS INTEGER) AS is_hybrid_donor,
  CAST(g.t AS INTEGER) AS is_teacher, CAST(g.r AS INTEGER) AS is_teacher_referred, CAST(g.s AS INTEGER) AS is_marketing_subscribed,
  CAST(g.mg AS INTEGER) AS is_major_gift_donor,
  CAST(CASE WHEN g.donor_id IS NULL THEN NULL WHEN g.mb > 0 THEN 1 ELSE 0 END AS INTEGER) AS ever_used_account_credit,
  g.bal AS current_account_credit_balance
FROM u LEFT JOIN g ON g.donor_id = u.donor_id LEFT JOIN m ON m.donor_id = u.donor_id
