-- key: donor_id, email_type, email_sent_month
-- Distinct sent / opened / clicked emails per donor, type and New York send month since 2023-07-01 UTC.
SELECT CASE WHEN d.donor_id IS NOT NULL THEN e.donor_id END AS donor_id, e.email_type,
  strftime(timezone('America/New_York', e.sent_at), '%Y-%m') AS email_sent_month,
  CAST(count(DISTINCT e.email_id) AS BIGINT) AS email_sent_count,
  CAST(count(DISTINCT e.email_id) FILTER (WHERE e.last_opened_at IS NOT NULL) AS BIGINT) AS email_open_count,
  CAST(count(DISTINCT e.email_id) FILTER (WHERE e.last_clicked_at IS NOT NULL) AS BIGINT) AS email_click_count
FROM email_events e LEFT JOIN (SELECT DISTINCT donor_id FROM donor_accounts) d ON d.donor_id = e.donor_id
WHERE e.sent_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00'
GROUP BY 1, 2, 3
