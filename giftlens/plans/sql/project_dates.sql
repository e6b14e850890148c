-- key: project_id
-- New York posted, funded and expiry dates of projects posted since 2021-07-01 UTC.
SELECT school_id, teacher_id, project_id,
  CAST(timezone('America/New_York', posted_at) AS DATE) AS project_last_posted_date,
  CAST(timezone('America/New_York', funded_at) AS DATE) AS project_funded_date,
  CAST(timezone('America/New_York', expired_at) AS DATE) AS project_expiration_date
FROM projects
WHERE posted_at >= TIMESTAMPTZ '2021-07-01 00:00:00+00' AND project_id > 0
  AND NOT coalesce(is_essentials_list, false) AND coalesce(upper(school_state) <> 'PR', true)
