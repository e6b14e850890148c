-- Gives to a previously supported teacher / a new school within 365 days of 2025-01-01.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
pt AS (SELECT DISTINCT donor_id, teacher_id FROM gift_records WHERE payment_date < DATE '2025-01-01' AND teacher_id IS NOT NULL),
ps AS (SELECT DISTINCT donor_id, school_id FROM gift_records WHERE payment_date < DATE '2025-01-01' AND school_id IS NOT NULL),
t AS (SELECT DISTINCT f.donor_id FROM f JOIN pt ON pt.donor_id = f.donor_id AND pt.teacher_id = f.teacher_id WHERE f.dd < 365),
s AS (SELECT DISTINCT f.donor_id FROM f WHERE f.dd < 365 AND f.school_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM ps WHERE ps.donor_id = f.donor_id AND ps.school_id = f.school_id))
SELECT u.donor_id,
  CAST(CASE WHEN t.donor_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label_will_give_to_teacher_previously_supported_next_365d,
  CAST(CASE WHEN s.donor_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label_will_give_to_new_schools_next_365d
FROM u LEFT JOIN t ON t.donor_id = u.donor_id LEFT JOIN s ON s.donor_id = u.donor_id
