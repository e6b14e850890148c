-- Month, quarter and cyclic weekday (Monday = 0) of the first gift before 2025-01-01.
WITH f AS (SELECT donor_id, min(payment_date) AS d FROM gift_records WHERE payment_date < DATE '2025-01-01' GROUP BY donor_id)
SELECT donor_id, CAST(month(d) AS INTEGER) AS first_donation_month, CAST(quarter(d) AS INTEGER) AS first_donation_quarter,
  sin(2 * pi() * (isodow(d) - 1) / 7) AS first_donation_dow_sin, cos(2 * pi() * (isodow(d) - 1) / 7) AS first_donation_dow_cos
FROM f
