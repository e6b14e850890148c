-- key: donor_id, year
-- Yearly giving per donor split into calendar-quarter amounts.
SELECT donor_id, CAST(year(payment_date) AS INTEGER) AS year,
  coalesce(sum(payment_amount) FILTER (WHERE quarter(payment_date) = 1), 0.0) AS q1_amount,
  coalesce(sum(payment_amount) FILTER (WHERE quarter(payment_date) = 2), 0.0) AS q2_amount,
  coalesce(sum(payment_amount) FILTER (WHERE quarter(payment_date) = 3), 0.0) AS q3_amount,
  coalesce(sum(payment_amount) FILTER (WHERE quarter(payment_date) = 4), 0.0) AS q4_amount,
  sum(payment_amount) AS total_amount
FROM gift_records GROUP BY donor_id, year(payment_date)
