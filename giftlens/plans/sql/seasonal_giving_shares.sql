-- Shares of amount in August-September, December 24-31 and on weekends before 2025-01-01.
SELECT donor_id,
  coalesce(sum(payment_amount) FILTER (WHERE month(payment_date) IN (8, 9)), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_in_back_to_school,
  coalesce(sum(payment_amount) FILTER (WHERE month(payment_date) = 12 AND day(payment_date) >= 24), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_in_final_week_of_year,
  coalesce(sum(payment_amount) FILTER (WHERE isodow(payment_date) IN (6, 7)), 0) / (sum(payment_amount) + 1e-6) AS pct_amount_on_weekends
FROM gift_records WHERE payment_date < DATE '2025-01-01' GROUP BY donor_id
