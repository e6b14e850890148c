-- Email volume, open and click rates over 3 and 12 completed months before 2025-01-01, trend and recency.
WITH e AS (
  SELECT DISTINCT donor_id, email_id, CAST(date_trunc('month', timezone('America/New_York', sent_at)) AS DATE) AS m,
    last_opened_at IS NOT NULL AS o, last_clicked_at IS NOT NULL AS k
  FROM email_events WHERE donor_id IS NOT NULL),
w AS (SELECT * FROM e WHERE m < DATE '2025-01-01'),
a AS (
  SELECT donor_id, max(m) AS last_m,
    count(DISTINCT email_id) FILTER (WHERE m >= DATE '2024-10-01') AS s3,
    count(DISTINCT email_id) FILTER (WHERE m >= DATE '2024-10-01' AND o) AS o3,
    count(DISTINCT email_id) FILTER (WHERE m >= DATE '2024-10-01' AND k) AS k3,
    count(DISTINCT email_id) FILTER (WHERE m >= DATE '2024-01-01') AS s12,
    count(DISTINCT email_id) FILTER (WHERE m >= DATE '2024-01-01' AND o) AS o12,
    count(DISTINCT email_id) FILTER (WHERE m >= DATE '2024-01-01' AND k) AS k12
  FROM w GROUP BY donor_id)
SELECT donor_id,
  CAST(CASE WHEN s3 > 0 THEN s3 END AS BIGINT) AS emails_sent_3m, CAST(CASE WHEN s3 > 0 THEN o3 END AS BIGINT) AS emails_opened_3m,
  CAST(CASE WHEN s3 > 0 THEN k3 END AS BIGINT) AS emails_clicked_3m,
  CASE WHEN s3 > 0 THEN o3 / (s3 + 1e-6) END AS email_open_rate_3m, CASE WHEN s3 > 0 THEN k3 / (s3 + 1e-6) END AS email_click_rate_3m,
  CAST(CASE WHEN s12 > 0 THEN s12 END AS BIGINT) AS emails_sent_12m, CAST(CASE WHEN s12 > 0 THEN o12 END AS BIGINT) AS emails_opened_12m,
  CAST(CASE WHEN s12 > 0 THEN k12 END AS BIGINT) AS emails_clicked_12m,
  CASE WHEN s12 > 0 THEN o12 / (s12 + 1e-6) END AS email_open_rate_12m, CASE WHEN s12 > 0 THEN k12 / (s12 + 1e-6) END AS email_click_rate_12m,
  CASE WHEN s3 > 0 AND s12 > 0 THEN o3 / (s3 + 1e-6) - o12 / (s12 + 1e-6) END AS email_open_rate_velocity_3m_vs_12m,
  CAST(date_diff('day', last_m, DATE '2025-01-01') AS INTEGER) AS days_since_last_email_sent
FROM a
