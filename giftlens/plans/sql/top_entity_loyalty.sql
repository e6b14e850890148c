-- Share of amount to the largest single teacher, school, category and grade before 2025-01-01.
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
t AS (SELECT donor_id, sum(payment_amount) AS tot FROM h GROUP BY donor_id),
v AS (
  SELECT donor_id, 'teacher' AS dim, CAST(teacher_id AS VARCHAR) AS val, payment_amount FROM h WHERE teacher_id IS NOT NULL
  UNION ALL SELECT donor_id, 'school', CAST(school_id AS VARCHAR), payment_amount FROM h WHERE school_id IS NOT NULL
  UNION ALL SELECT donor_id, 'category', project_category, payment_amount FROM h WHERE project_category IS NOT NULL
  UNION ALL SELECT donor_id, 'grade', project_grade, payment_amount FROM h WHERE project_grade IS NOT NULL),
s AS (SELECT donor_id, dim, val, sum(payment_amount) AS a FROM v GROUP BY ALL),
m AS (SELECT donor_id, dim, max(a) AS top FROM s GROUP BY ALL)
SELECT t.donor_id,
  max(top) FILTER (WHERE dim = 'teacher') / (t.tot + 1e-9) AS pct_amount_to_top_teacher,
  max(top) FILTER (WHERE dim = 'school') / (t.tot + 1e-9) AS pct_amount_to_top_school,
  max(top) FILTER (WHERE dim = 'category') / (t.tot + 1e-9) AS pct_amount_to_top_category,
  max(top) FILTER (WHERE dim = 'grade') / (t.tot + 1e-9) AS pct_amount_to_top_grade
FROM t LEFT JOIN m ON m.donor_id = t.donor_id GROUP BY t.donor_id, t.tot
