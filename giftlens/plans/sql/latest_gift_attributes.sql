-- Latest non-NULL value of each gift attribute before 2025-01-01 (order: payment_date, gift_id).
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
o AS (SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY payment_date, gift_id) AS k FROM h),
l AS (
  SELECT donor_id,
    arg_max(payment_amount, k) AS amt,
    arg_max(is_green_payment, k) FILTER (WHERE is_green_payment IS NOT NULL) AS green_text,
    arg_max(match_xyi_multiplier, k) FILTER (WHERE match_xyi_multiplier IS NOT NULL) AS m,
    arg_max(project_total_cost, k) FILTER (WHERE project_total_cost IS NOT NULL) AS ptc,
    arg_max(project_got_fully_funded, k) FILTER (WHERE project_got_fully_funded IS NOT NULL) AS ff,
    arg_max(teacher_lifetime_projects_fully_funded, k) FILTER (WHERE teacher_lifetime_projects_fully_funded IS NOT NULL) AS tff,
    arg_max(gift_is_projects_first, k) FILTER (WHERE gift_is_projects_first IS NOT NULL) AS fst,
    arg_max(gift_is_projects_last, k) FILTER (WHERE gift_is_projects_last IS NOT NULL) AS lst,
    arg_max(optional_donation_rate, k) FILTER (WHERE optional_donation_rate IS NOT NULL) AS odr,
    arg_max(gift_card_purchase, k) FILTER (WHERE gift_card_purchase IS NOT NULL) AS gc,
    arg_max(project_grade, k) FILTER (WHERE project_grade IS NOT NULL) AS grade,
    arg_max(project_category, k) FILTER (WHERE project_category IS NOT NULL) AS cat
  FROM o GROUP BY donor_id)
SELECT donor_id,
  CASE WHEN lower(trim(green_text)) = 't' THEN amt ELSE 0.0 END AS latest_gift_amount_green,
  CASE WHEN lower(trim(green_text)) = 't' THEN 0.0 ELSE amt END AS latest_gift_amount_nongreen,
  m AS latest_match_xyi_multiplier, ptc AS latest_project_total_cost, CAST(ff AS INTEGER) AS latest_project_got_fully_funded,
  CAST(tff AS BIGINT) AS latest_teacher_lifetime_projects_fully_funded, CAST(fst AS INTEGER) AS latest_donation_is_projects_first,
  CAST(lst AS INTEGER) AS latest_donation_is_projects_last,
  CAST(CASE WHEN lower(trim(green_text)) = 't' THEN 1 ELSE 0 END AS INTEGER) AS latest_payment_type_is_green,
  odr AS latest_optional_donation_percent, CAST(gc AS INTEGER) AS latest_is_giftcard_purchase,
  grade AS latest_project_grade, cat AS latest_project_category
FROM l
