-- Future-giving labels at 2025-01-01 on the donor universe.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
a AS (
  SELECT donor_id, max(CASE WHEN dd < 30 THEN 1 ELSE 0 END) AS g30, max(CASE WHEN dd < 90 THEN 1 ELSE 0 END) AS g90,
    max(CASE WHEN dd < 365 THEN 1 ELSE 0 END) AS g365, count(*) FILTER (WHERE dd < 365) AS n365,
    count(*) FILTER (WHERE dd < 365 AND lower(trim(is_green_payment)) = 't') AS ng,
    max(CASE WHEN dd < 365 AND payment_on_big_event = 1 THEN 1 ELSE 0 END) AS big, min(dd) AS nxt
  FROM f GROUP BY donor_id)
SELECT u.donor_id,
  CAST(coalesce(g30, 0) AS INTEGER) AS label_will_give_next_30d, CAST(coalesce(g90, 0) AS INTEGER) AS label_will_give_next_90d,
  CAST(coalesce(g365, 0) AS INTEGER) AS label_will_give_next_365d,
  CAST(1 - coalesce(g30, 0) AS INTEGER) AS label_will_not_give_next_30d, CAST(1 - coalesce(g90, 0) AS INTEGER) AS label_will_not_give_next_90d,
  CAST(1 - coalesce(g365, 0) AS INTEGER) AS label_will_not_give_next_365d,
  CAST(CASE WHEN n365 >= 2 THEN 1 ELSE 0 END AS INTEGER) AS label_will_give_2plus_times_next_365d,
  CAST(coalesce(big, 0) AS INTEGER) AS label_will_make_big_event_gift_next_365d,
  CAST(coalesce(n365, 0) AS BIGINT) AS label_num_gifts_next_365d, CAST(coalesce(ng, 0) AS BIGINT) AS label_num_green_gifts_next_365d,
  CAST(coalesce(nxt, 366) AS BIGINT) AS label_time_to_next_gift_days
FROM u LEFT JOIN a ON a.donor_id = u.donor_id
