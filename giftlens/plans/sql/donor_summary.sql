-- Three-year green giving, teacher and referral flags and all-time monthly charges per donor.
WITH p AS (
  SELECT p.* FROM payments p
  WHERE p.is_green AND CAST(timezone('America/New_York', p.received_at) AS DATE) >= DATE '2022-01-01'
    AND CAST(timezone('America/New_York', p.received_at) AS DATE) < DATE '2025-01-01'
    AND p.donor_id IN (SELECT donor_id FROM donor_accounts WHERE NOT coalesce(grant_account, false))
    AND NOT EXISTS (SELECT 1 FROM projects j WHERE j.project_id = p.project_id AND coalesce(j.sponsor_is_government, false))),
g AS (SELECT donor_id, sum(amount) AS s, count(DISTINCT coalesce(donation_id, gift_purchase_id)) AS c FROM p GROUP BY donor_id),
r AS (
  SELECT s.donor_id, sum(c.amount) AS tot FROM recurring_charges c JOIN subscriptions s ON s.subscription_id = c.subscription_id
  WHERE c.event_type IN (0, 1) GROUP BY s.donor_id)
SELECT g.donor_id,
  CASE WHEN coalesce(d.first_cart_is_teacher_referred, false) THEN 'Yes' ELSE 'No' END AS teacher_referred,
  CASE WHEN lower(trim(d.is_teacher)) = 'yes' THEN 'Yes' ELSE 'No' END AS is_teacher,
  CAST(g.s AS DECIMAL(38, 2)) AS payment_green_amount, CAST(g.c AS BIGINT) AS payment_green_count,
  CAST(coalesce(r.tot, 0) AS DECIMAL(38, 2)) AS recurring_total
FROM g LEFT JOIN donor_accounts d ON d.donor_id = g.donor_id LEFT JOIN r ON r.donor_id = g.donor_id
