-- Web labels at 2025-01-01 on the donor universe.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
p AS (
  SELECT r.*, t.donor_id,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
           THEN TRY_CAST(replace(start_time, ' ', 'T') || 'Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
           THEN TRY_CAST(start_time AS TIMESTAMPTZ) END AS ts
  FROM (SELECT DISTINCT * FROM site_sessions) r JOIN tracking_users t ON t.tracking_user_id = r.tracking_user_id WHERE t.donor_id IS NOT NULL),
d AS (SELECT *, date_diff('day', DATE '2025-01-01', CAST(timezone('UTC', ts) AS DATE)) AS dd FROM p WHERE ts IS NOT NULL),
a AS (
  SELECT donor_id, max(CASE WHEN dd < 30 THEN 1 ELSE 0 END) AS v, count(DISTINCT session_id) AS s,
    count(*) FILTER (WHERE lower(landing_page) LIKE '%/project/%') AS pv
  FROM d WHERE dd >= 0 AND dd < 90 GROUP BY donor_id)
SELECT u.donor_id, CAST(coalesce(v, 0) AS INTEGER) AS label_will_visit_site_next_30d, CAST(coalesce(s, 0) AS BIGINT) AS label_num_sessions_next_90d,
  CAST(coalesce(pv, 0) AS BIGINT) AS label_project_page_views_next_90d
FROM u LEFT JOIN a ON a.donor_id = u.donor_id
