-- Every payment's place in its donor's and project's history, the teacher's record and thank-you status.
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
  FROM a LEFT JOIN projects j USING (project_id) LEFT JOIN essentials_lists l USING (essentials_list_id)),
carts AS (
  SELECT donor_id, giving_cart_id, row_number() OVER (PARTITION BY donor_id ORDER BY t, giving_cart_id) AS donation_n
  FROM (SELECT donor_id, giving_cart_id, min(received_at) AS t FROM payments WHERE donor_id IS NOT NULL AND giving_cart_id IS NOT NULL GROUP BY ALL)),
ends AS (
  SELECT project_id, arg_min(donation_id, (t, donation_id)) AS f, arg_max(donation_id, (t, donation_id)) AS l
  FROM (SELECT project_id, donation_id, min(received_at) AS t FROM b WHERE project_id IS NOT NULL AND donation_id IS NOT NULL GROUP BY ALL) GROUP BY 1),
funded AS (SELECT teacher_id, count(*) AS n FROM projects WHERE funded_at IS NOT NULL GROUP BY 1),
given AS (SELECT teacher_id, count(DISTINCT donation_id) AS n FROM b GROUP BY 1),
g AS (
  SELECT b.*, carts.donation_n, CAST(coalesce(b.donation_id = ends.f, false) AS INTEGER) AS gift_is_projects_first,
    CAST(coalesce(b.donation_id = ends.l, false) AS INTEGER) AS gift_is_projects_last,
    CASE WHEN b.teacher_id IS NOT NULL THEN coalesce(funded.n, 0) END AS teacher_lifetime_projects_fully_funded,
    CASE WHEN b.teacher_id IS NOT NULL THEN coalesce(given.n, 0) END AS teacher_lifetime_donations,
    CASE WHEN feedback_required = 'Y' THEN 'Opted in' WHEN feedback_required IS NOT NULL AND is_sty_offered THEN 'Opted out'
      WHEN NOT is_sty_eligible THEN 'Not eligible' END AS sty_status,
    d.optional_donation_rate, d.match_xyi_multiplier, CAST(coalesce(d.is_anonymous, false) AS INTEGER) AS donation_is_anonymous
  FROM b LEFT JOIN carts USING (donor_id, giving_cart_id) LEFT JOIN ends USING (project_id)
    LEFT JOIN funded ON b.teacher_id = funded.teacher_id LEFT JOIN given ON b.teacher_id = given.teacher_id
    LEFT JOIN donations d USING (donation_id))
SELECT payment_id, donation_n, gift_is_projects_first, gift_is_projects_last, teacher_lifetime_projects_fully_funded,
  teacher_lifetime_donations, sty_status, optional_donation_rate, match_xyi_multiplier, donation_is_anonymous
FROM g
