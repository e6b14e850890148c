-- key: payment_id
-- Payment type, DAF, gift-card and green flags of each raw payment.
SELECT payment_id,
  CASE WHEN payment_type_detailed IN ('cc-amex', 'cc-visa', 'cc-mastercard', 'cc-discover', 'cc-google', 'cc-diners', 'cc-jcb', 'cc-unionpay', 'cc-legacy') THEN 'credit'
       WHEN payment_type_detailed = 'debit' THEN 'giftcard'
       WHEN payment_type_detailed IN ('amazon', 'paypal', 'check') THEN payment_type_detailed ELSE 'OTHER' END AS payment_type,
  CAST(CASE WHEN received_check_type IN ('DONOR_ADVISED_FUND', 'IRA', 'CHARIOT_DAF') THEN 1 ELSE 0 END AS INTEGER) AS daf_payment,
  CAST(CASE WHEN donation_type <> 'donation' THEN 1 ELSE 0 END AS INTEGER) AS gift_card_purchase,
  CAST(is_green AS INTEGER) AS is_green_payment
FROM payments
