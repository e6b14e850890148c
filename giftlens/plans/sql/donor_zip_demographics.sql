-- Census attributes of the donor's earliest gift ZIP before 2025-01-01, else the earliest subscription ZIP.
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
gz AS (SELECT donor_id, arg_min(donor_zip, (payment_date, gift_id)) FILTER (WHERE donor_zip IS NOT NULL) AS z FROM h GROUP BY donor_id),
sz AS (SELECT donor_id, arg_min(donor_zip, (joined_at, subscription_id)) AS z FROM subscriptions WHERE donor_zip IS NOT NULL GROUP BY donor_id),
u AS (SELECT donor_id FROM h UNION SELECT donor_id FROM subscriptions WHERE joined_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND donor_id IS NOT NULL),
r AS (
  SELECT u.donor_id, coalesce(gz.z, sz.z) AS raw FROM u LEFT JOIN gz ON gz.donor_id = u.donor_id LEFT JOIN sz ON sz.donor_id = u.donor_id),
z AS (SELECT donor_id, CASE WHEN regexp_full_match(trim(raw), '[0-9]+') THEN TRY_CAST(trim(raw) AS INTEGER) END AS zip5 FROM r)
SELECT z.donor_id, z.zip5 AS donor_zip5,
  c.pct_households_with_children AS zip_pct_households_with_children, c.pct_in_labor_force AS zip_pct_in_labor_force,
  c.unemployment_rate AS zip_unemployment_rate, c.pct_single_parent AS zip_pct_single_parent, c.pct_minority AS zip_pct_minority,
  c.avg_household_size AS zip_avg_household_size, c.median_age AS zip_median_age, c.median_home_value AS zip_median_home_value,
  ln(1 + c.total_population) AS zip_log_total_population
FROM z LEFT JOIN zip_census c ON c.zip5 = z.zip5
