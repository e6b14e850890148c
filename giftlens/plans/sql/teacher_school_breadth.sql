-- Distinct teachers, schools, categories, grades and school ZIPs supported before 2025-01-01.
SELECT donor_id,
  CAST(count(DISTINCT teacher_id) AS BIGINT) AS num_unique_teachers,
  CAST(count(DISTINCT school_id) AS BIGINT) AS num_unique_schools,
  CAST(count(DISTINCT project_category) AS BIGINT) AS num_unique_categories,
  CAST(count(DISTINCT project_grade) AS BIGINT) AS num_unique_grades,
  CAST(count(DISTINCT school_zip) AS BIGINT) AS num_unique_school_zips
FROM gift_records WHERE payment_date < DATE '2025-01-01' GROUP BY donor_id
