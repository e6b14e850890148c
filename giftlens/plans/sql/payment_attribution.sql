-- Project, school, teacher and referral channel of every payment.
-- key: payment_id
WITH a AS (
  SELECT p.* EXCLUDE (project_id), coalesce(p.project_id, o.intended_project_id) AS project_id, o.source, o.medium, o.batch_name
  FROM payments p LEFT JOIN payment_origins o USING (payment_id)),
b AS (
  SELECT a.*, j.school_id, substr(j.school_zip, 1, 5) AS school_zip, j.category AS project_category, j.total_cost AS project_total_cost,
    coalesce(j.teacher_id, l.teacher_id, TRY_CAST(nullif(regexp_extract(batch_name, '_TEACH_([0-9]+)$', 1), '') AS BIGINT)) AS teacher_id,
    CASE WHEN j.grade IS NULL THEN '' WHEN j.grade IN ('Grades PreK-2', 'Grades 3-5', 'Grades 6-8', 'Grades 9-12') THEN j.grade ELSE 'unknown' END AS project_grade,
    CAST(j.funded_at IS NOT NULL OR coalesce(j.is_essentials_list, false) AS INTEGER) AS project_got_fully_funded,
    CAST(j.essentials_list_id IS NOT NULL AS INTEGER) AS is_classroom_essentials_list,
    coalesce(j.sponsor_is_government, false) AS government,
    CASE WHEN source IS NULL THEN 'unattributed' WHEN lower(source) = 'dc' THEN 'sharetools' WHEN lower(medium) IN ('email', 'ad') THEN lower(medium) ELSE 'other' END AS referral_source,
    medium AS referral_medium
  FROM a LEFT JOIN projects j USING (project_id) LEFT JOIN essentials_lists l USING (essentials_list_id))
SELECT payment_id, project_id, school_id, school_zip, teacher_id, project_category, project_grade, project_total_cost,
  project_got_fully_funded, is_classroom_essentials_list, referral_source, referral_medium
FROM b
