-- All gifts of the donors that qualify at 2025-01-01, in the layout that donor snapshots read.
-- key: gift_id
WITH a AS (
  SELECT p.* EXCLUDE (project_id), coalesce(p.project_id, o.intended_project_id) AS project_id, o.source, o.medium, o.batch_name
  FROM payments p LEFT JOIN payment_origins o USING (payment_id)),
b AS (
  SELECT a.*, j.school_id, substr(j.school_zip, 1, 5) AS school_zip, j.category AS project_category, j.total_cost AS project_total_cost,
    coalesce(j.teacher_id, l.teacher_id, TRY_CAST(nullif(regexp_extract(batch_name, '_TEACH_([0-9]+)$', 1), '') AS BIGINT)) AS teacher_id,
    CASE WHEN j.grade IS NULL THEN '' WHEN j.grade IN ('Grades PreK-2', 'Grades 3-5', 'Grades 6-8', 'Grades 9-12') THEN j.grade ELSE 'unknown' END AS project_grade,
    CAST(j.funded_at IS NOT NULL OR coalesce(j.is_essentials_list, false) AS INTEGER) AS project_got_fully_funded,
    CAST(j.essentials_list_id IS NOT NULL AS INTEGER) AS is_classroom_essentials_list,
    coalesce(j.sponsor_is_government, false) AS government,
    CASE WHEN source IS NULL THEN 'unattributed' WHEN lower(source) = 'dc' THEN 'sharetools' WHEN lower(medium) IN ('email', 'ad') THEN lower(medium) ELSE 'other' END AS referral_source,
    medium AS referral_medium
  FROM a LEFT JOIN projects j USING (project_id) LEFT JOIN essentials_lists l USING (essentials_list_id)),
carts AS (
  SELECT donor_id, giving_cart_id, row_number() OVER (PARTITION BY donor_id ORDER BY t, giving_cart_id) AS donation_n
  FROM (SELECT donor_id, giving_cart_id, min(received_at) AS t FROM payments WHERE donor_id IS NOT NULL AND giving_cart_id IS NOT NULL GROUP BY ALL)),
ends AS (
  SELECT project_id, arg_min(donation_id, (t, donation_id)) AS f, arg_max(donation_id, (t, donation_id)) AS l
  FROM (SELECT project_id, donation_id, min(received_at) AS t FROM b WHERE project_id IS NOT NULL AND donation_id IS NOT NULL GROUP BY ALL) GROUP BY 1),
funded AS (SELECT teacher_id, count(*) AS n FROM projects WHERE funded_at IS NOT NULL GROUP BY 1),
given AS (SELECT teacher_id, count(DISTINCT donation_id) AS n FROM b GROUP BY 1),
g AS (
  SELECT b.*, carts.donation_n, CAST(coalesce(b.donation_id = ends.f, false) AS INTEGER) AS gift_is_projects_first,
    CAST(coalesce(b.donation_id = ends.l, false) AS INTEGER) AS gift_is_projects_last,
    CASE WHEN b.teacher_id IS NOT NULL THEN coalesce(funded.n, 0) END AS teacher_lifetime_projects_fully_funded,
    CASE WHEN b.teacher_id IS NOT NULL THEN coalesce(given.n, 0) END AS teacher_lifetime_donations,
    CASE WHEN feedback_required = 'Y' THEN 'Opted in' WHEN feedback_required IS NOT NULL AND is_sty_offered THEN 'Opted out'
      WHEN NOT is_sty_eligible THEN 'Not eligible' END AS sty_status,
    d.optional_donation_rate, d.match_xyi_multiplier, CAST(coalesce(d.is_anonymous, false) AS INTEGER) AS donation_is_anonymous
  FROM b LEFT JOIN carts USING (donor_id, giving_cart_id) LEFT JOIN ends USING (project_id)
    LEFT JOIN funded ON b.teacher_id = funded.teacher_id LEFT JOIN given ON b.teacher_id = given.teacher_id
    LEFT JOIN donations d USING (donation_id)),
eligible AS (WITH p AS (
  SELECT p.* FROM payments p
  WHERE p.is_green AND p.received_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND p.received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND p.donor_id IN (SELECT donor_id FROM donor_accounts WHERE NOT coalesce(grant_account, false))
    AND NOT EXISTS (SELECT 1 FROM projects j WHERE j.project_id = p.project_id
                    AND (coalesce(j.sponsor_is_government, false) OR coalesce(upper(j.school_state) = 'PR', false)))),
a AS (
  SELECT donor_id, count(DISTINCT coalesce(donation_id, gift_purchase_id)) AS c, sum(amount) AS s FROM p GROUP BY donor_id)
SELECT donor_id, CAST(c AS BIGINT) AS green_count_3y, CAST(s AS DECIMAL(38, 2)) AS green_amount_3y FROM a
WHERE (c >= 8 AND s >= 100) OR (c >= 4 AND s >= 200) OR (c >= 2 AND s >= 500) OR (c >= 1 AND s >= 1000)),
status AS (SELECT a.donor_id,
  CAST(coalesce(subscribed_to_marketing_emails = 1 AND lower(coalesce(do_not_contact, '')) <> 't'
    AND lower(coalesce(major_gift_status, '')) NOT IN ('converted to major donor', 'outreach initiated'), false) AS INTEGER) AS subscribed_to_marketing_emails,
  CAST(coalesce(lower(major_gift_status) = 'converted to major donor', false) AS INTEGER) AS major_gift_donor,
  CAST(coalesce(lower(trim(is_teacher)) = 'yes', false) AS INTEGER) AS is_teacher,
  CAST(coalesce(first_cart_is_teacher_referred, false) AS INTEGER) AS is_teacher_referred,
  CAST(coalesce(has_recurring_donation, false) AS INTEGER) AS is_monthly_donor,
  CAST(coalesce(available_balance, 0) AS DOUBLE) AS account_credit_balance,
  substr(donor_zip, 1, 5) AS donor_zip
FROM donor_accounts a LEFT JOIN donor_credits USING (donor_id)),
recoded AS (SELECT payment_id,
  CASE WHEN payment_type_detailed IN ('cc-amex', 'cc-visa', 'cc-mastercard', 'cc-discover', 'cc-google', 'cc-diners', 'cc-jcb', 'cc-unionpay', 'cc-legacy') THEN 'credit'
       WHEN payment_type_detailed = 'debit' THEN 'giftcard'
       WHEN payment_type_detailed IN ('amazon', 'paypal', 'check') THEN payment_type_detailed ELSE 'OTHER' END AS payment_type,
  CAST(CASE WHEN received_check_type IN ('DONOR_ADVISED_FUND', 'IRA', 'CHARIOT_DAF') THEN 1 ELSE 0 END AS INTEGER) AS daf_payment,
  CAST(CASE WHEN donation_type <> 'donation' THEN 1 ELSE 0 END AS INTEGER) AS gift_card_purchase,
  CAST(is_green AS INTEGER) AS is_green_payment
FROM payments),
places AS (SELECT lpad(CAST(zip5 AS VARCHAR), 5, '0') AS zip, centroid_lat || ',' || centroid_lon AS lat_long FROM zip_census),
big AS (SELECT DISTINCT event_date FROM big_event_days WHERE is_big_event),
r AS (
  SELECT g.payment_id, g.donor_id, CAST(timezone('America/New_York', received_at) AS DATE) AS payment_date, donation_n,
    CAST(CAST(timezone('America/New_York', received_at) AS DATE) IN (SELECT event_date FROM big) AS INTEGER) AS payment_on_big_event,
    s.subscribed_to_marketing_emails, s.is_teacher_referred, s.is_teacher, s.is_monthly_donor, s.major_gift_donor, daf_payment,
    g.teacher_id, g.school_id, g.school_zip, sp.lat_long AS school_lat_long, s.donor_zip, dp.lat_long AS donor_lat_long, project_category,
    gift_is_projects_first, gift_is_projects_last, gift_card_purchase, sty_status, optional_donation_rate, match_xyi_multiplier, project_grade,
    referral_source, referral_medium, teacher_lifetime_projects_fully_funded, teacher_lifetime_donations, project_got_fully_funded,
    project_total_cost, is_classroom_essentials_list, donation_is_anonymous, recoded.payment_type,
    CASE WHEN is_green THEN 't' WHEN NOT is_green THEN 'f' END AS is_green_payment, amount, is_green, s.account_credit_balance
  FROM g JOIN eligible USING (donor_id) LEFT JOIN status s USING (donor_id) JOIN recoded USING (payment_id)
    LEFT JOIN places sp ON sp.zip = g.school_zip LEFT JOIN places dp ON dp.zip = s.donor_zip
  WHERE NOT government)
SELECT min(payment_id) AS gift_id, * EXCLUDE (payment_id, amount, is_green, account_credit_balance), CAST(sum(amount) AS DOUBLE) AS payment_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE is_green), 0) AS DOUBLE) AS green_payment_amount, any_value(account_credit_balance) AS account_credit_balance
FROM r GROUP BY ALL
