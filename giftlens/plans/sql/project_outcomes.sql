-- Funding success, match usage and project cost of projects given to before 2025-01-01.
SELECT donor_id,
  avg(coalesce(project_got_fully_funded, 0)) AS pct_projects_fully_funded,
  avg(coalesce(match_xyi_multiplier - 1, 0)) FILTER (WHERE optional_donation_rate IS NOT NULL) AS mean_match_multiplier,
  avg(CASE WHEN match_xyi_multiplier > 1 THEN 1.0 ELSE 0.0 END) AS pct_gifts_with_match,
  avg(project_total_cost) AS mean_project_total_cost,
  median(project_total_cost) AS median_project_total_cost
FROM gift_records WHERE payment_date < DATE '2025-01-01' GROUP BY donor_id
