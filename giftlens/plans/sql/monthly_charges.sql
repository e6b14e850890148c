-- key: donor_id, charge_date
-- Positive monthly-program charge totals per donor and UTC charge day with subscription status.
WITH c AS (
  SELECT s.donor_id, CAST(timezone('UTC', r.created_at) AS DATE) AS charge_date, r.amount, s.is_active
  FROM recurring_charges r JOIN subscriptions s ON s.subscription_id = r.subscription_id WHERE r.event_type IN (0, 1)),
d AS (
  SELECT donor_id, charge_date, sum(amount) AS amt, max(CASE WHEN is_active THEN 1 ELSE 0 END) AS act FROM c GROUP BY ALL HAVING sum(amount) > 0),
s AS (
  SELECT donor_id, max(longest_month_streak) AS streak, CAST(timezone('America/New_York', min(joined_at)) AS DATE) AS j,
    CAST(timezone('America/New_York', max(retired_at)) AS DATE) AS r FROM subscriptions GROUP BY donor_id)
SELECT d.donor_id, d.charge_date, CAST(d.act AS INTEGER) AS monthly_subscription_active, CAST(s.streak AS BIGINT) AS monthly_subscription_longest_streak,
  s.j AS monthly_subscription_joined_date, s.r AS monthly_subscription_retired_date, CAST(d.amt AS DECIMAL(38, 2)) AS monthly_subscription_payment_amount
FROM d LEFT JOIN s ON s.donor_id = d.donor_id
