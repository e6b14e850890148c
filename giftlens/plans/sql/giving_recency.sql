-- Days from the latest and second-latest gift (by date, then gift_id) to 2025-01-01.
WITH r AS (
  SELECT donor_id, payment_date,
    row_number() OVER (PARTITION BY donor_id ORDER BY payment_date DESC, gift_id DESC) AS rn
  FROM gift_records WHERE payment_date < DATE '2025-01-01')
SELECT donor_id,
  CAST(date_diff('day', max(payment_date) FILTER (WHERE rn = 1), DATE '2025-01-01') AS INTEGER) AS days_since_last_gift,
  CAST(date_diff('day', max(payment_date) FILTER (WHERE rn = 2), DATE '2025-01-01') AS INTEGER) AS days_since_second_to_last_gift
FROM r GROUP BY donor_id
