-- Lifetime volume, size distribution, tenure and early-gift share at 2025-01-01.
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
agg AS (
  SELECT donor_id, min(payment_date) AS f, max(payment_date) AS l, count(*) AS n, sum(payment_amount) AS s,
    median(payment_amount) AS med, max(payment_amount) AS mx, stddev_samp(payment_amount) AS sd, avg(payment_amount) AS av,
    max(donation_n) AS seq, avg(CASE WHEN donation_n <= 3 THEN 1.0 ELSE 0.0 END) AS early
  FROM h GROUP BY donor_id)
SELECT donor_id, f AS first_donation_date, l AS last_donation_date,
  CAST(date_diff('day', f, DATE '2025-01-01') AS INTEGER) AS tenure_days,
  date_diff('day', f, DATE '2025-01-01') / 365.25 AS tenure_years,
  CASE WHEN date_diff('day', f, DATE '2025-01-01') / 365.25 < 1 THEN 0.0
       WHEN date_diff('day', f, DATE '2025-01-01') / 365.25 < 3 THEN 1.0
       WHEN date_diff('day', f, DATE '2025-01-01') / 365.25 < 5 THEN 3.0 ELSE 5.0 END AS tenure_bucket,
  CAST(n AS BIGINT) AS lifetime_gift_count, s AS lifetime_amount, med AS lifetime_median_gift_amount,
  mx AS lifetime_max_gift_amount, sd / (av + 1e-9) AS lifetime_cv_gift_amount,
  CAST(seq AS BIGINT) AS max_donation_sequence_number, early AS pct_early_gifts_in_lifetime
FROM agg
