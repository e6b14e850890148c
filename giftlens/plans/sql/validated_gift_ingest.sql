-- key: gift_id
-- Gift rows with all required values, with normalised green flag, coordinates and ZIP5.
WITH g AS (SELECT *, string_split(donor_lat_long, ',') AS dp, string_split(school_lat_long, ',') AS sp FROM gift_records
           WHERE donor_id IS NOT NULL AND payment_date IS NOT NULL AND payment_amount IS NOT NULL),
p AS (
  SELECT *,
    CASE WHEN len(dp) = 2 THEN TRY_CAST(trim(dp[1]) AS DOUBLE) END AS a1, CASE WHEN len(dp) = 2 THEN TRY_CAST(trim(dp[2]) AS DOUBLE) END AS b1,
    CASE WHEN len(sp) = 2 THEN TRY_CAST(trim(sp[1]) AS DOUBLE) END AS a2, CASE WHEN len(sp) = 2 THEN TRY_CAST(trim(sp[2]) AS DOUBLE) END AS b2
  FROM g)
SELECT gift_id, donor_id, payment_date, payment_amount,
  CAST(CASE WHEN lower(trim(is_green_payment)) IN ('t', 'true') THEN 1 WHEN lower(trim(is_green_payment)) IN ('f', 'false') THEN 0 END AS INTEGER) AS is_green,
  CASE WHEN isfinite(a1) AND isfinite(b1) THEN a1 END AS donor_lat, CASE WHEN isfinite(a1) AND isfinite(b1) THEN b1 END AS donor_lon,
  CASE WHEN isfinite(a2) AND isfinite(b2) THEN a2 END AS school_lat, CASE WHEN isfinite(a2) AND isfinite(b2) THEN b2 END AS school_lon,
  CASE WHEN regexp_full_match(trim(donor_zip), '[0-9]+') THEN TRY_CAST(trim(donor_zip) AS INTEGER) END AS donor_zip5
FROM p
