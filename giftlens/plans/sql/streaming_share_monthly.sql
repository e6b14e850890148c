-- key: donor_id, share_sent_month
-- Distinct share events per donor and New York month over events that arrived within 30 days.
SELECT donor_id, strftime(timezone('America/New_York', event_at), '%Y-%m') AS share_sent_month,
  CAST(count(DISTINCT event_id) AS BIGINT) AS share_event_count
FROM share_actions WHERE event_id IS NOT NULL AND ingested_at - event_at <= INTERVAL 30 DAY
GROUP BY 1, 2
