-- key: donor_id, activity_date
-- Distinct sessions and distinct on-time rows per identified donor and UTC day (rows over three days late drop).
WITH p AS (
  SELECT DISTINCT s.*,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
           THEN TRY_CAST(replace(start_time, ' ', 'T') || 'Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
           THEN TRY_CAST(start_time AS TIMESTAMPTZ) END AS ts
  FROM site_sessions s),
d AS (SELECT p.*, u.donor_id FROM p JOIN tracking_users u ON u.tracking_user_id = p.tracking_user_id
      WHERE u.donor_id IS NOT NULL AND p.ts IS NOT NULL AND p.ingested_at - p.ts <= INTERVAL 3 DAY)
SELECT donor_id, CAST(timezone('UTC', ts) AS DATE) AS activity_date, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions_day,
  CAST(count(*) AS BIGINT) AS rows_day
FROM d GROUP BY 1, 2
