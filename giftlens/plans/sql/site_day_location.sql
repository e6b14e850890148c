-- key: donor_id, activity_date
-- Latest non-blank region and city per identified donor and UTC day, chosen independently.
WITH p AS (
  SELECT s.*, t.donor_id,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
           THEN TRY_CAST(replace(start_time, ' ', 'T') || 'Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
           THEN TRY_CAST(start_time AS TIMESTAMPTZ) END AS ts
  FROM site_sessions s JOIN tracking_users t ON t.tracking_user_id = s.tracking_user_id WHERE t.donor_id IS NOT NULL),
d AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS activity_date FROM p WHERE ts IS NOT NULL),
k AS (SELECT DISTINCT donor_id, activity_date FROM d),
r AS (SELECT donor_id, activity_date, region FROM (
  SELECT *, row_number() OVER (PARTITION BY donor_id, activity_date ORDER BY ts DESC, region DESC) AS rn FROM d WHERE region IS NOT NULL AND region <> '') WHERE rn = 1),
c AS (SELECT donor_id, activity_date, city FROM (
  SELECT *, row_number() OVER (PARTITION BY donor_id, activity_date ORDER BY ts DESC, city DESC) AS rn FROM d WHERE city IS NOT NULL AND city <> '') WHERE rn = 1)
SELECT k.donor_id, k.activity_date, r.region, c.city FROM k
LEFT JOIN r ON r.donor_id = k.donor_id AND r.activity_date = k.activity_date
LEFT JOIN c ON c.donor_id = k.donor_id AND c.activity_date = k.activity_date
