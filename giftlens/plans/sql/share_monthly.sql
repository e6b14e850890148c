-- key: donor_id, share_sent_month
-- Tracked share events per donor and New York month.
SELECT donor_id, strftime(timezone('America/New_York', event_at), '%Y-%m') AS share_sent_month,
  CAST(count(event_id) AS BIGINT) AS share_event_count
FROM share_actions GROUP BY 1, 2
