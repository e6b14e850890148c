-- Referral channel of the latest gift before 2025-01-01 and whether the donor shared in that month.
WITH l AS (
  SELECT donor_id, referral_medium, referral_source, date_trunc('month', payment_date) AS m
  FROM (SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY payment_date DESC, gift_id DESC) AS rn
        FROM gift_records WHERE payment_date < DATE '2025-01-01') WHERE rn = 1),
s AS (
  SELECT DISTINCT donor_id, date_trunc('month', timezone('America/New_York', event_at)) AS m
  FROM share_actions WHERE donor_id IS NOT NULL AND event_id IS NOT NULL)
SELECT l.donor_id,
  CASE WHEN referral_medium IN ('email', 'directlink', 'facebook', 'nextdoor', 'sharetray', 'mobilesharetray', 'page', 'ig', 'sendfriend') THEN referral_medium
       WHEN referral_source IN ('dc', 'google') THEN referral_source ELSE 'Oth' END AS latest_referral_channel,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.donor_id = l.donor_id AND CAST(s.m AS DATE) = CAST(l.m AS DATE)) THEN 1 ELSE 0 END AS INTEGER) AS latest_shared_any
FROM l
