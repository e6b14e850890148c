-- Channel shares of amount and gifts, lifetime and over the 12 months before 2025-01-01.
WITH h AS (
  SELECT *, CASE WHEN lower(trim(is_green_payment)) = 't' THEN 1 ELSE 0 END AS gr
  FROM gift_records WHERE payment_date < DATE '2025-01-01'),
s AS (
  SELECT donor_id, 'lifetime' AS sc, * EXCLUDE (donor_id) FROM h
  UNION ALL SELECT donor_id, '12m', * EXCLUDE (donor_id) FROM h WHERE payment_date >= DATE '2024-01-01'),
a AS (
  SELECT donor_id, sc,
    coalesce(sum(payment_amount) FILTER (WHERE daf_payment = 1), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_daf,
    count(*) FILTER (WHERE daf_payment = 1) / (count(*) + 1e-6) AS pct_count_daf,
    coalesce(sum(green_payment_amount), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_green,
    sum(gr) / (count(*) + 1e-6) AS pct_count_green,
    coalesce(sum(payment_amount) FILTER (WHERE payment_on_big_event = 1), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_big_event,
    count(*) FILTER (WHERE payment_on_big_event = 1) / (count(*) + 1e-6) AS pct_count_big_event,
    count(*) FILTER (WHERE gift_card_purchase = 1) / (count(*) + 1e-6) AS pct_gifts_gift_card,
    coalesce(sum(payment_amount) FILTER (WHERE gift_card_purchase = 1), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_gift_card,
    avg(optional_donation_rate) AS avg_optional_donation_rate,
    count(*) FILTER (WHERE donation_is_anonymous = 1) / (count(*) + 1e-6) AS pct_gifts_anonymous,
    coalesce(sum(payment_amount) FILTER (WHERE is_classroom_essentials_list = 1), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_classroom_essentials
  FROM s GROUP BY donor_id, sc)
SELECT l.donor_id,
  l.pct_amount_daf AS pct_amount_daf_lifetime, l.pct_count_daf AS pct_count_daf_lifetime,
  l.pct_amount_green AS pct_amount_green_lifetime, l.pct_count_green AS pct_count_green_lifetime,
  l.pct_amount_big_event AS pct_amount_big_event_lifetime, l.pct_count_big_event AS pct_count_big_event_lifetime,
  l.pct_gifts_gift_card AS pct_gifts_gift_card_lifetime, l.pct_amount_gift_card AS pct_amount_gift_card_lifetime,
  l.avg_optional_donation_rate AS avg_optional_donation_rate_lifetime, l.pct_gifts_anonymous AS pct_gifts_anonymous_lifetime,
  l.pct_amount_classroom_essentials AS pct_amount_classroom_essentials_lifetime,
  m.pct_amount_daf AS pct_amount_daf_12m, m.pct_count_daf AS pct_count_daf_12m,
  m.pct_amount_green AS pct_amount_green_12m, m.pct_count_green AS pct_count_green_12m,
  m.pct_amount_big_event AS pct_amount_big_event_12m, m.pct_count_big_event AS pct_count_big_event_12m,
  m.pct_gifts_gift_card AS pct_gifts_gift_card_12m, m.pct_amount_gift_card AS pct_amount_gift_card_12m,
  m.avg_optional_donation_rate AS avg_optional_donation_rate_12m, m.pct_gifts_anonymous AS pct_gifts_anonymous_12m,
  m.pct_amount_classroom_essentials AS pct_amount_classroom_essentials_12m
FROM a l LEFT JOIN a m ON m.donor_id = l.donor_id AND m.sc = '12m'
WHERE l.sc = 'lifetime'
