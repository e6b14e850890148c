-- Next-gift category and grade, local giving and top-category concentration after 2025-01-01.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
n AS (SELECT donor_id, project_category, project_grade FROM (
  SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY payment_date, gift_id) AS rn FROM f) WHERE rn = 1),
x AS (
  SELECT donor_id, string_split(donor_lat_long, ',') AS dp, string_split(school_lat_long, ',') AS sp FROM f WHERE dd < 365),
y AS (
  SELECT donor_id,
    CASE WHEN len(dp) = 2 THEN TRY_CAST(trim(dp[1]) AS DOUBLE) END AS la1, CASE WHEN len(dp) = 2 THEN TRY_CAST(trim(dp[2]) AS DOUBLE) END AS lo1,
    CASE WHEN len(sp) = 2 THEN TRY_CAST(trim(sp[1]) AS DOUBLE) END AS la2, CASE WHEN len(sp) = 2 THEN TRY_CAST(trim(sp[2]) AS DOUBLE) END AS lo2
  FROM x),
z AS (
  SELECT donor_id, CASE WHEN isfinite(la1) AND isfinite(lo1) AND isfinite(la2) AND isfinite(lo2) THEN
      pow(sin(radians(la2 - la1) / 2), 2) + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2) END AS a FROM y),
loc AS (SELECT donor_id, max(CASE WHEN a BETWEEN 0 AND 1 AND 2 * 3958.8 * asin(sqrt(a)) <= 25 THEN 1 ELSE 0 END) AS loc FROM z GROUP BY donor_id),
cs AS (SELECT donor_id, project_category, sum(payment_amount) AS s FROM f WHERE dd < 365 AND project_category IS NOT NULL GROUP BY ALL),
ct AS (SELECT donor_id, sum(payment_amount) AS tot FROM f WHERE dd < 365 GROUP BY donor_id),
top AS (SELECT ct.donor_id, CASE WHEN tot <> 0 THEN coalesce(max(cs.s), 0) / tot ELSE 0.0 END AS share FROM ct LEFT JOIN cs ON cs.donor_id = ct.donor_id GROUP BY ct.donor_id, tot)
SELECT u.donor_id, coalesce(n.project_category, 'NONE') AS label_next_gift_category, coalesce(n.project_grade, 'NONE') AS label_next_gift_grade_band,
  CAST(coalesce(loc.loc, 0) AS INTEGER) AS label_will_give_local_next_365d,
  coalesce(top.share, 0.0) AS label_pct_future_dollars_to_top_category_next_365d
FROM u LEFT JOIN n ON n.donor_id = u.donor_id LEFT JOIN loc ON loc.donor_id = u.donor_id LEFT JOIN top ON top.donor_id = u.donor_id
