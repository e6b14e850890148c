-- Sharing volume, active months, rhythm between share months and coverage before 2025-01-01.
WITH m AS (
  SELECT donor_id, CAST(date_trunc('month', timezone('America/New_York', event_at)) AS DATE) AS m, count(*) AS n
  FROM share_actions WHERE donor_id IS NOT NULL AND event_id IS NOT NULL GROUP BY ALL),
k AS (SELECT *, date_diff('day', lag(m) OVER (PARTITION BY donor_id ORDER BY m), m) AS gap FROM m WHERE m < DATE '2025-01-01'),
a AS (
  SELECT donor_id, sum(n) AS life, sum(n) FILTER (WHERE m >= DATE '2024-01-01') AS e12,
    count(*) FILTER (WHERE m >= DATE '2024-01-01') AS am12, avg(gap) AS gm, stddev_samp(gap) AS gs, min(m) AS f, max(m) AS l
  FROM k GROUP BY donor_id)
SELECT donor_id, CAST(life AS BIGINT) AS share_events_lifetime, CAST(e12 AS BIGINT) AS share_events_12m,
  CAST(CASE WHEN am12 > 0 THEN am12 END AS BIGINT) AS share_active_months_12m,
  gm AS share_gap_mean_days, gs / (gm + 1e-6) AS share_gap_cv_days,
  am12 / (greatest(1, 12 * (year(l) - year(f)) + month(l) - month(f)) + 1e-6) AS share_month_coverage_ratio
FROM a
