-- Email permission and teacher, monthly, major-gift and credit status of every donor account.
SELECT a.donor_id,
  CAST(coalesce(subscribed_to_marketing_emails = 1 AND lower(coalesce(do_not_contact, '')) <> 't'
    AND lower(coalesce(major_gift_status, '')) NOT IN ('converted to major donor', 'outreach initiated'), false) AS INTEGER) AS subscribed_to_marketing_emails,
  CAST(coalesce(lower(major_gift_status) = 'converted to major donor', false) AS INTEGER) AS major_gift_donor,
  CAST(coalesce(lower(trim(is_teacher)) = 'yes', false) AS INTEGER) AS is_teacher,
  CAST(coalesce(first_cart_is_teacher_referred, false) AS INTEGER) AS is_teacher_referred,
  CAST(coalesce(has_recurring_donation, false) AS INTEGER) AS is_monthly_donor,
  CAST(coalesce(available_balance, 0) AS DOUBLE) AS account_credit_balance,
  substr(donor_zip, 1, 5) AS donor_zip
FROM donor_accounts a LEFT JOIN donor_credits USING (donor_id)
