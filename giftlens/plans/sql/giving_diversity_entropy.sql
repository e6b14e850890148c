-- Shannon entropy of gift counts across teachers, schools, categories, grades and school ZIPs.
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
n AS (SELECT donor_id, count(*) AS rows_h FROM h GROUP BY donor_id),
v AS (
  SELECT donor_id, 'teacher' AS dim, CAST(teacher_id AS VARCHAR) AS val FROM h WHERE teacher_id IS NOT NULL
  UNION ALL SELECT donor_id, 'school', CAST(school_id AS VARCHAR) FROM h WHERE school_id IS NOT NULL
  UNION ALL SELECT donor_id, 'category', project_category FROM h WHERE project_category IS NOT NULL
  UNION ALL SELECT donor_id, 'grade', project_grade FROM h WHERE project_grade IS NOT NULL
  UNION ALL SELECT donor_id, 'zip', school_zip FROM h WHERE school_zip IS NOT NULL),
c AS (SELECT donor_id, dim, val, count(*) AS k FROM v GROUP BY ALL),
p AS (SELECT donor_id, dim, k / sum(k) OVER (PARTITION BY donor_id, dim) AS p FROM c),
e AS (SELECT donor_id, dim, -sum(p * ln(p + 1e-9)) AS ent FROM p GROUP BY ALL)
SELECT n.donor_id,
  CASE WHEN n.rows_h > 1 THEN max(ent) FILTER (WHERE dim = 'teacher') END AS entropy_teacher,
  CASE WHEN n.rows_h > 1 THEN max(ent) FILTER (WHERE dim = 'school') END AS entropy_school,
  CASE WHEN n.rows_h > 1 THEN max(ent) FILTER (WHERE dim = 'category') END AS entropy_category,
  CASE WHEN n.rows_h > 1 THEN max(ent) FILTER (WHERE dim = 'grade') END AS entropy_grade,
  CASE WHEN n.rows_h > 1 THEN max(ent) FILTER (WHERE dim = 'zip') END AS entropy_zip
FROM n LEFT JOIN e ON e.donor_id = n.donor_id GROUP BY n.donor_id, n.rows_h
