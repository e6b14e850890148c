-- key: cohort, donor_id
-- Donors at 2025-01-01 in each named, overlapping cohort, with cohort sizes.
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
g AS (SELECT donor_id, max(is_teacher) AS t, count(*) AS n, sum(payment_amount) AS amt,
        date_diff('day', min(payment_date), DATE '2025-01-01') / 365.25 AS ten FROM h GROUP BY donor_id),
m AS (SELECT DISTINCT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01' AND donor_id IS NOT NULL),
u AS (SELECT donor_id FROM g UNION SELECT donor_id FROM m),
x AS (
  SELECT 'all' AS cohort, donor_id FROM u
  UNION ALL SELECT 'teachers_3plus', donor_id FROM g WHERE t = 1 AND n > 3
  UNION ALL SELECT 'midlevel_tenured', donor_id FROM g WHERE amt >= 500 AND ten BETWEEN 1 AND 5
  UNION ALL SELECT 'monthly_only', donor_id FROM m WHERE donor_id NOT IN (SELECT donor_id FROM g))
SELECT cohort, donor_id, CAST(count(*) OVER (PARTITION BY cohort) AS BIGINT) AS cohort_size FROM x
