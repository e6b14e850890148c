-- Seasonal and campaign giving labels for the 365 days after 2025-01-01.
WITH u AS (
  SELECT DISTINCT donor_id FROM (
    SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
    UNION ALL
    SELECT donor_id FROM subscriptions WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
      AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')) WHERE donor_id IS NOT NULL),
f AS (SELECT g.*, date_diff('day', DATE '2025-01-01', g.payment_date) AS dd FROM gift_records g WHERE g.payment_date >= DATE '2025-01-01'),
a AS (
  SELECT donor_id,
    max(CASE WHEN month(payment_date) IN (8, 9) THEN 1 ELSE 0 END) AS bts,
    max(CASE WHEN month(payment_date) = 12 AND day(payment_date) >= 24 THEN 1 ELSE 0 END) AS eoy,
    max(CASE WHEN payment_date IN (DATE '2021-11-29', DATE '2021-11-30', DATE '2021-12-01', DATE '2022-11-28', DATE '2022-11-29', DATE '2022-11-30',
      DATE '2023-11-27', DATE '2023-11-28', DATE '2023-11-29', DATE '2024-12-02', DATE '2024-12-03', DATE '2024-12-04',
      DATE '2025-12-01', DATE '2025-12-02', DATE '2025-12-03') THEN 1 ELSE 0 END) AS gt,
    count(*) FILTER (WHERE payment_on_big_event = 1) AS big,
    coalesce(sum(payment_amount) FILTER (WHERE dd < 90), 0) AS q1, coalesce(sum(payment_amount) FILTER (WHERE dd >= 90 AND dd < 180), 0) AS q2,
    coalesce(sum(payment_amount) FILTER (WHERE dd >= 180 AND dd < 270), 0) AS q3, coalesce(sum(payment_amount) FILTER (WHERE dd >= 270), 0) AS q4
  FROM f WHERE dd < 365 GROUP BY donor_id)
SELECT u.donor_id, CAST(coalesce(bts, 0) AS INTEGER) AS label_will_give_in_back_to_school_season,
  CAST(coalesce(eoy, 0) AS INTEGER) AS label_will_give_during_eoy, CAST(coalesce(gt, 0) AS INTEGER) AS label_will_give_during_giving_tuesday,
  CAST(CASE WHEN big >= 2 THEN 1 ELSE 0 END AS INTEGER) AS label_will_be_event_responsive_next_12m,
  CASE WHEN a.donor_id IS NULL THEN 'NONE'
       WHEN q1 >= greatest(q2, q3, q4) THEN 'Q1' WHEN q2 >= greatest(q3, q4) THEN 'Q2' WHEN q3 >= q4 THEN 'Q3' ELSE 'Q4' END
    AS label_quarter_of_max_future_giving_next_12m
FROM u LEFT JOIN a ON a.donor_id = u.donor_id
