-- Email labels at 2025-01-01 on the donor universe.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
e AS (
  SELECT donor_id, email_id, min(sent_at) AS sent_at, bool_or(last_opened_at IS NOT NULL) AS o, bool_or(last_clicked_at IS NOT NULL) AS k,
    bool_or(coalesce(is_campaign_email, false)) AS camp, bool_or(coalesce(event_type = 'unsubscribe', false)) AS ue, max(unsubscribed_at) AS ua
  FROM email_events WHERE donor_id IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sent_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND sent_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' AS in90 FROM e),
a AS (
  SELECT donor_id, count(*) FILTER (WHERE in90) AS s, count(*) FILTER (WHERE in90 AND o) AS op, count(*) FILTER (WHERE in90 AND k) AS cl,
    max(CASE WHEN (in90 AND ue) OR (ua >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ua < TIMESTAMPTZ '2025-04-01 00:00:00+00') THEN 1 ELSE 0 END) AS un
  FROM w GROUP BY donor_id),
nc AS (
  SELECT donor_id, o, k FROM (
    SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY sent_at, email_id) AS rn FROM e
    WHERE camp AND sent_at > TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE rn = 1)
SELECT u.donor_id,
  CASE WHEN s > 0 THEN op / s ELSE 0.0 END AS label_email_open_rate_next_90d,
  CASE WHEN s > 0 THEN cl / s ELSE 0.0 END AS label_email_click_rate_next_90d,
  CAST(coalesce(nc.o, false) AS INTEGER) AS label_will_open_next_campaign_email,
  CAST(coalesce(nc.k, false) AS INTEGER) AS label_will_click_next_campaign_email,
  CAST(coalesce(un, 0) AS INTEGER) AS label_will_unsubscribe_next_90d
FROM u LEFT JOIN a ON a.donor_id = u.donor_id LEFT JOIN nc ON nc.donor_id = u.donor_id
