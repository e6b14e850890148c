-- Donor-to-school great-circle distance: median, share within 15 miles and local flag.
WITH h AS (
  SELECT donor_id,
    string_split(donor_lat_long, ',') AS dp, string_split(school_lat_long, ',') AS sp
  FROM gift_records WHERE payment_date < DATE '2025-01-01'),
p AS (
  SELECT donor_id,
    CASE WHEN len(dp) = 2 THEN TRY_CAST(trim(dp[1]) AS DOUBLE) END AS la1, CASE WHEN len(dp) = 2 THEN TRY_CAST(trim(dp[2]) AS DOUBLE) END AS lo1,
    CASE WHEN len(sp) = 2 THEN TRY_CAST(trim(sp[1]) AS DOUBLE) END AS la2, CASE WHEN len(sp) = 2 THEN TRY_CAST(trim(sp[2]) AS DOUBLE) END AS lo2
  FROM h),
v AS (
  SELECT donor_id,
    CASE WHEN isfinite(la1) AND isfinite(lo1) AND isfinite(la2) AND isfinite(lo2) THEN
      pow(sin(radians(la2 - la1) / 2), 2) + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2) END AS a
  FROM p),
d AS (SELECT donor_id, CASE WHEN a BETWEEN 0 AND 1 THEN 2 * 3958.8 * asin(sqrt(a)) END AS dist FROM v)
SELECT donor_id, median(dist) AS median_donor_to_project_distance_mi,
  count(*) FILTER (WHERE dist <= 15) / count(*) AS pct_gifts_within_15mi,
  CAST(CASE WHEN count(*) FILTER (WHERE dist <= 15) / count(*) > 0.75 THEN 1 ELSE 0 END AS INTEGER) AS is_local_donor
FROM d GROUP BY donor_id
