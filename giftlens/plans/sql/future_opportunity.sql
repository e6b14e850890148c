-- Whether the most-funded teacher and school before 2025-01-01 have a project open in the following year.
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
d AS (SELECT DISTINCT donor_id FROM h),
ts AS (SELECT donor_id, teacher_id, sum(payment_amount) AS a FROM h WHERE teacher_id IS NOT NULL GROUP BY ALL),
tt AS (SELECT donor_id, teacher_id FROM (SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY a DESC, teacher_id) AS rn FROM ts) WHERE rn = 1),
ss AS (SELECT donor_id, school_id, sum(payment_amount) AS a FROM h WHERE school_id IS NOT NULL GROUP BY ALL),
st AS (SELECT donor_id, school_id FROM (SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY a DESC, school_id) AS rn FROM ss) WHERE rn = 1),
p AS (
  SELECT teacher_id, school_id,
    CAST(timezone('America/New_York', posted_at) AS DATE) AS pd,
    least(CAST(timezone('America/New_York', funded_at) AS DATE), CAST(timezone('America/New_York', expired_at) AS DATE)) AS ed
  FROM projects
  WHERE posted_at >= TIMESTAMPTZ '2021-07-01 00:00:00+00' AND project_id > 0
    AND NOT coalesce(is_essentials_list, false) AND coalesce(upper(school_state) <> 'PR', true)),
o AS (SELECT * FROM p WHERE pd <= DATE '2025-01-01' + INTERVAL 365 DAY AND ed >= DATE '2025-01-01')
SELECT d.donor_id,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM o WHERE o.teacher_id = tt.teacher_id) THEN 1 ELSE 0 END AS INTEGER) AS teacher_still_available_during_range,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM o WHERE o.school_id = st.school_id) THEN 1 ELSE 0 END AS INTEGER) AS school_still_available_during_range
FROM d LEFT JOIN tt ON tt.donor_id = d.donor_id LEFT JOIN st ON st.donor_id = d.donor_id
