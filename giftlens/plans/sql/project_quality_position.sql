-- Supported-teacher track record and first / last project gift shares before 2025-01-01.
SELECT donor_id,
  avg(teacher_lifetime_projects_fully_funded) AS mean_teacher_lifetime_projects_fully_funded,
  avg(teacher_lifetime_donations) AS mean_teacher_lifetime_donations,
  count(*) FILTER (WHERE gift_is_projects_first = 1) / (count(*) + 1e-6) AS pct_gifts_first_project,
  coalesce(sum(payment_amount) FILTER (WHERE gift_is_projects_first = 1), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_first_project,
  count(*) FILTER (WHERE gift_is_projects_last = 1) / (count(*) + 1e-6) AS pct_gifts_last_project,
  coalesce(sum(payment_amount) FILTER (WHERE gift_is_projects_last = 1), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_last_project
FROM gift_records WHERE payment_date < DATE '2025-01-01' GROUP BY donor_id
