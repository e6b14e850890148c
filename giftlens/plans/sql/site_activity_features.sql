-- Web activity per donor over the three months before 2025-01-01 (exact repeats counted once).
WITH r AS (
  SELECT DISTINCT s.* FROM site_sessions s),
p AS (
  SELECT r.*, u.donor_id,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
           THEN TRY_CAST(replace(start_time, ' ', 'T') || 'Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
           THEN TRY_CAST(start_time AS TIMESTAMPTZ) END AS ts
  FROM r JOIN tracking_users u ON u.tracking_user_id = r.tracking_user_id WHERE u.donor_id IS NOT NULL),
d AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day,
    coalesce(lower(landing_page) LIKE '%/donors/givingcart.html%', false) AS cart,
    CASE WHEN isfinite(TRY_CAST(trim(duration_in_minutes) AS DOUBLE)) THEN TRY_CAST(trim(duration_in_minutes) AS DOUBLE) ELSE 0 END AS dur
  FROM p WHERE ts IS NOT NULL),
w AS (SELECT * FROM d WHERE day >= DATE '2024-10-01' AND day < DATE '2025-01-01'),
a AS (
  SELECT donor_id, count(DISTINCT day) AS days, count(DISTINCT session_id) AS sess, sum(dur) AS dur,
    count(*) FILTER (WHERE cart) AS cart_rows,
    count(DISTINCT day) FILTER (WHERE utm_campaign IS NOT NULL AND utm_campaign <> '') AS camp_days
  FROM w GROUP BY donor_id),
lc AS (SELECT donor_id, max(day) AS d FROM d WHERE cart AND day < DATE '2025-01-01' GROUP BY donor_id)
SELECT a.donor_id, CAST(days AS BIGINT) AS days_with_any_site_activity_3m, sess / days AS avg_sessions_per_active_day_3m,
  dur / sess AS avg_session_duration_min_3m, cart_rows / (days + 1e-6) AS checkout_intent_min_per_session_3m,
  camp_days / (days + 1e-6) AS campaign_session_share_3m,
  CAST(date_diff('day', lc.d, DATE '2025-01-01') AS INTEGER) AS days_since_last_cart_visit
FROM a LEFT JOIN lc ON lc.donor_id = a.donor_id
