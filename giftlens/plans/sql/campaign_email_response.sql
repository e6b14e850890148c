-- Each campaign email with the donor's gifts before its day, counted anew for every email.
-- key: email_id
WITH e AS (
  SELECT DISTINCT ON (email_id) email_id, donor_id, CAST(timezone('America/New_York', sent_at) AS DATE) AS as_of,
    CAST(last_opened_at IS NOT NULL AS INTEGER) AS opened, CAST(last_clicked_at IS NOT NULL AS INTEGER) AS clicked
  FROM email_events WHERE is_campaign_email AND donor_id IS NOT NULL)
SELECT email_id, e.donor_id, as_of,
  nullif(count(*) FILTER (WHERE payment_date < as_of), 0) AS lifetime_gift_count,
  sum(payment_amount) FILTER (WHERE payment_date < as_of) AS lifetime_amount,
  nullif(count(*) FILTER (WHERE payment_date < as_of AND payment_date >= as_of - INTERVAL 12 MONTH), 0) AS gift_count_12m,
  sum(payment_amount) FILTER (WHERE payment_date < as_of AND payment_date >= as_of - INTERVAL 12 MONTH) AS gift_amount_12m,
  CAST(as_of - max(payment_date) FILTER (WHERE payment_date < as_of) AS INTEGER) AS days_since_last_gift, opened, clicked,
  CAST(count(*) FILTER (WHERE payment_date >= as_of AND payment_date < as_of + 30) > 0 AS INTEGER) AS will_give_next_30d
FROM e LEFT JOIN gift_records g ON g.donor_id = e.donor_id GROUP BY email_id, e.donor_id, as_of, opened, clicked
