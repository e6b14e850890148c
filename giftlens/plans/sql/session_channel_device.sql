-- key: donor_id, activity_date, session_id
-- One acquisition channel and device per identified session-day.
WITH p AS (
  SELECT s.*, t.donor_id,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
           THEN TRY_CAST(replace(start_time, ' ', 'T') || 'Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
           THEN TRY_CAST(start_time AS TIMESTAMPTZ) END AS ts
  FROM site_sessions s JOIN tracking_users t ON t.tracking_user_id = s.tracking_user_id WHERE t.donor_id IS NOT NULL),
d AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS activity_date FROM p WHERE ts IS NOT NULL)
SELECT donor_id, activity_date, session_id,
  CASE WHEN NOT bool_or(coalesce(utm_source, '') <> '') THEN 'unattributed'
       WHEN bool_or(coalesce(lower(utm_source) = 'dc', false)) THEN 'sharetools'
       WHEN bool_or(coalesce(lower(utm_medium) = 'email', false)) THEN 'email'
       WHEN bool_or(coalesce(lower(utm_medium) = 'ad', false)) THEN 'ad' ELSE 'other' END AS session_channel,
  CASE WHEN bool_or(coalesce(device_type = 'Mobile', false)) THEN 'Mobile' WHEN bool_or(coalesce(device_type = 'Desktop', false)) THEN 'Desktop'
       WHEN bool_or(coalesce(device_type = 'Tablet', false)) THEN 'Tablet' END AS session_device_type
FROM d GROUP BY donor_id, activity_date, session_id
