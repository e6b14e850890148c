-- Recent versus prior giving ratios at 2025-01-01.
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
a AS (
  SELECT donor_id,
    sum(payment_amount) FILTER (WHERE payment_date >= DATE '2024-10-01') AS a0_3,
    sum(payment_amount) FILTER (WHERE payment_date >= DATE '2024-01-01' AND payment_date < DATE '2024-10-01') AS a3_12,
    sum(payment_amount) FILTER (WHERE payment_date >= DATE '2024-01-01') AS a0_12,
    sum(payment_amount) FILTER (WHERE payment_date >= DATE '2022-01-01' AND payment_date < DATE '2024-01-01') AS a12_36,
    count(*) FILTER (WHERE payment_date >= DATE '2024-01-01') AS n0_12,
    count(*) FILTER (WHERE payment_date >= DATE '2022-01-01' AND payment_date < DATE '2024-01-01') AS n12_36
  FROM h GROUP BY donor_id)
SELECT donor_id,
  a0_3 / (a3_12 + 1e-6) AS amount_velocity_0to3_vs_3to12,
  a0_12 / (a12_36 + 1e-6) AS amount_velocity_0to12_vs_12to36,
  CASE WHEN n0_12 > 0 AND n12_36 > 0 THEN n0_12 / (n12_36 + 1e-6) END AS count_velocity_0to12_vs_12to36
FROM a
