-- Mean and coefficient of variation of gaps between consecutive gifts in the 730 days before 2025-01-01.
WITH r AS (
  SELECT donor_id, date_diff('day', lag(payment_date) OVER (PARTITION BY donor_id ORDER BY payment_date, gift_id), payment_date) AS gap
  FROM gift_records WHERE payment_date >= DATE '2025-01-01' - INTERVAL 730 DAY AND payment_date < DATE '2025-01-01')
SELECT donor_id, avg(gap) AS mean_gap_between_gifts_days_last2yr,
  stddev_samp(gap) / (avg(gap) + 1e-9) AS cv_gap_between_gifts_days_last2yr
FROM r WHERE gap IS NOT NULL GROUP BY donor_id
