-- Counts, amounts and medians in 3, 12 and 36 calendar-month windows before 2025-01-01, split by green flag.
WITH h AS (
  SELECT donor_id, payment_date, payment_amount,
    CASE lower(trim(is_green_payment)) WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS g
  FROM gift_records WHERE payment_date < DATE '2025-01-01'),
w AS (
  SELECT donor_id, 3 AS m, payment_amount, g FROM h WHERE payment_date >= DATE '2024-10-01'
  UNION ALL SELECT donor_id, 12, payment_amount, g FROM h WHERE payment_date >= DATE '2024-01-01'
  UNION ALL SELECT donor_id, 36, payment_amount, g FROM h WHERE payment_date >= DATE '2022-01-01'),
s AS (
  SELECT donor_id, m, count(*) AS n, sum(payment_amount) AS a, median(payment_amount) AS med,
    count(*) FILTER (WHERE g = 1) AS ng, coalesce(sum(payment_amount) FILTER (WHERE g = 1), 0.0) AS ag,
    count(*) FILTER (WHERE g = 0) AS nn, coalesce(sum(payment_amount) FILTER (WHERE g = 0), 0.0) AS an
  FROM w GROUP BY donor_id, m),
d AS (SELECT DISTINCT donor_id FROM h)
SELECT d.donor_id,
  CAST(s3.n AS BIGINT) AS gift_count_3m, s3.a AS gift_amount_3m, s3.med AS median_gift_amount_3m,
  CAST(s3.ng AS BIGINT) AS gift_count_green_3m, s3.ag AS gift_amount_green_3m, CAST(s3.nn AS BIGINT) AS gift_count_nongreen_3m, s3.an AS gift_amount_nongreen_3m,
  CAST(s12.n AS BIGINT) AS gift_count_12m, s12.a AS gift_amount_12m, s12.med AS median_gift_amount_12m,
  CAST(s12.ng AS BIGINT) AS gift_count_green_12m, s12.ag AS gift_amount_green_12m, CAST(s12.nn AS BIGINT) AS gift_count_nongreen_12m, s12.an AS gift_amount_nongreen_12m,
  CAST(s36.n AS BIGINT) AS gift_count_36m, s36.a AS gift_amount_36m, s36.med AS median_gift_amount_36m,
  CAST(s36.ng AS BIGINT) AS gift_count_green_36m, s36.ag AS gift_amount_green_36m, CAST(s36.nn AS BIGINT) AS gift_count_nongreen_36m, s36.an AS gift_amount_nongreen_36m
FROM d
LEFT JOIN s s3 ON s3.donor_id = d.donor_id AND s3.m = 3
LEFT JOIN s s12 ON s12.donor_id = d.donor_id AND s12.m = 12
LEFT JOIN s s36 ON s36.donor_id = d.donor_id AND s36.m = 36
