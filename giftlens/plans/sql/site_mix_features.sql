-- Page-kind and device mix per donor over the three months before 2025-01-01.
WITH r AS (SELECT DISTINCT s.* FROM site_sessions s),
p AS (
  SELECT r.*, u.donor_id,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
           THEN TRY_CAST(replace(start_time, ' ', 'T') || 'Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
           THEN TRY_CAST(start_time AS TIMESTAMPTZ) END AS ts
  FROM r JOIN tracking_users u ON u.tracking_user_id = r.tracking_user_id WHERE u.donor_id IS NOT NULL),
w AS (
  SELECT *, lower(landing_page) AS lp, lower(trim(device_type)) AS dev FROM p
  WHERE ts IS NOT NULL AND CAST(timezone('UTC', ts) AS DATE) >= DATE '2024-10-01' AND CAST(timezone('UTC', ts) AS DATE) < DATE '2025-01-01'),
a AS (
  SELECT donor_id, count(*) AS n,
    count(*) FILTER (WHERE lp LIKE '%/project/%') AS pr, count(*) FILTER (WHERE lp LIKE '%/classroom/%') AS te,
    count(*) FILTER (WHERE lp LIKE '%/donors/search.html%') AS se,
    count(*) FILTER (WHERE dev = 'mobile') AS mo, count(*) FILTER (WHERE dev = 'desktop') AS de, count(*) FILTER (WHERE dev = 'tablet') AS ta
  FROM w GROUP BY donor_id)
SELECT donor_id, pr / (pr + te + se + 1e-6) AS share_project_page_session_pct_3m,
  te / (pr + te + se + 1e-6) AS share_teacher_page_session_pct_3m, se / (pr + te + se + 1e-6) AS share_search_page_session_pct_3m,
  mo / (n + 1e-6) AS device_share_mobile_3m, de / (n + 1e-6) AS device_share_desktop_3m, ta / (n + 1e-6) AS device_share_tablet_3m
FROM a
