-- key: feature
-- Max absolute pairwise-complete Pearson correlation with any earlier numeric gift column; dropped above 0.95.
WITH m AS (
SELECT 'donation_n' AS feature, 0 AS position, CAST(NULL AS DOUBLE) AS max_abs_corr_with_earlier
UNION ALL
SELECT 'payment_amount', 1, abs(coalesce(corr(payment_amount, donation_n), 0)) FROM gift_records
UNION ALL
SELECT 'green_payment_amount', 2, greatest(abs(coalesce(corr(green_payment_amount, donation_n), 0)), abs(coalesce(corr(green_payment_amount, payment_amount), 0))) FROM gift_records
UNION ALL
SELECT 'account_credit_balance', 3, greatest(abs(coalesce(corr(account_credit_balance, donation_n), 0)), abs(coalesce(corr(account_credit_balance, payment_amount), 0)), abs(coalesce(corr(account_credit_balance, green_payment_amount), 0))) FROM gift_records
UNION ALL
SELECT 'account_credit_amount', 4, greatest(abs(coalesce(corr(account_credit_amount, donation_n), 0)), abs(coalesce(corr(account_credit_amount, payment_amount), 0)), abs(coalesce(corr(account_credit_amount, green_payment_amount), 0)), abs(coalesce(corr(account_credit_amount, account_credit_balance), 0))) FROM gift_records
UNION ALL
SELECT 'payment_on_big_event', 5, greatest(abs(coalesce(corr(payment_on_big_event, donation_n), 0)), abs(coalesce(corr(payment_on_big_event, payment_amount), 0)), abs(coalesce(corr(payment_on_big_event, green_payment_amount), 0)), abs(coalesce(corr(payment_on_big_event, account_credit_balance), 0)), abs(coalesce(corr(payment_on_big_event, account_credit_amount), 0))) FROM gift_records
UNION ALL
SELECT 'subscribed_to_marketing_emails', 6, greatest(abs(coalesce(corr(subscribed_to_marketing_emails, donation_n), 0)), abs(coalesce(corr(subscribed_to_marketing_emails, payment_amount), 0)), abs(coalesce(corr(subscribed_to_marketing_emails, green_payment_amount), 0)), abs(coalesce(corr(subscribed_to_marketing_emails, account_credit_balance), 0)), abs(coalesce(corr(subscribed_to_marketing_emails, account_credit_amount), 0)), abs(coalesce(corr(subscribed_to_marketing_emails, payment_on_big_event), 0))) FROM gift_records
UNION ALL
SELECT 'is_teacher_referred', 7, greatest(abs(coalesce(corr(is_teacher_referred, donation_n), 0)), abs(coalesce(corr(is_teacher_referred, payment_amount), 0)), abs(coalesce(corr(is_teacher_referred, green_payment_amount), 0)), abs(coalesce(corr(is_teacher_referred, account_credit_balance), 0)), abs(coalesce(corr(is_teacher_referred, account_credit_amount), 0)), abs(coalesce(corr(is_teacher_referred, payment_on_big_event), 0)), abs(coalesce(corr(is_teacher_referred, subscribed_to_marketing_emails), 0))) FROM gift_records
UNION ALL
SELECT 'is_teacher', 8, greatest(abs(coalesce(corr(is_teacher, donation_n), 0)), abs(coalesce(corr(is_teacher, payment_amount), 0)), abs(coalesce(corr(is_teacher, green_payment_amount), 0)), abs(coalesce(corr(is_teacher, account_credit_balance), 0)), abs(coalesce(corr(is_teacher, account_credit_amount), 0)), abs(coalesce(corr(is_teacher, payment_on_big_event), 0)), abs(coalesce(corr(is_teacher, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(is_teacher, is_teacher_referred), 0))) FROM gift_records
UNION ALL
SELECT 'is_monthly_donor', 9, greatest(abs(coalesce(corr(is_monthly_donor, donation_n), 0)), abs(coalesce(corr(is_monthly_donor, payment_amount), 0)), abs(coalesce(corr(is_monthly_donor, green_payment_amount), 0)), abs(coalesce(corr(is_monthly_donor, account_credit_balance), 0)), abs(coalesce(corr(is_monthly_donor, account_credit_amount), 0)), abs(coalesce(corr(is_monthly_donor, payment_on_big_event), 0)), abs(coalesce(corr(is_monthly_donor, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(is_monthly_donor, is_teacher_referred), 0)), abs(coalesce(corr(is_monthly_donor, is_teacher), 0))) FROM gift_records
UNION ALL
SELECT 'major_gift_donor', 10, greatest(abs(coalesce(corr(major_gift_donor, donation_n), 0)), abs(coalesce(corr(major_gift_donor, payment_amount), 0)), abs(coalesce(corr(major_gift_donor, green_payment_amount), 0)), abs(coalesce(corr(major_gift_donor, account_credit_balance), 0)), abs(coalesce(corr(major_gift_donor, account_credit_amount), 0)), abs(coalesce(corr(major_gift_donor, payment_on_big_event), 0)), abs(coalesce(corr(major_gift_donor, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(major_gift_donor, is_teacher_referred), 0)), abs(coalesce(corr(major_gift_donor, is_teacher), 0)), abs(coalesce(corr(major_gift_donor, is_monthly_donor), 0))) FROM gift_records
UNION ALL
SELECT 'daf_payment', 11, greatest(abs(coalesce(corr(daf_payment, donation_n), 0)), abs(coalesce(corr(daf_payment, payment_amount), 0)), abs(coalesce(corr(daf_payment, green_payment_amount), 0)), abs(coalesce(corr(daf_payment, account_credit_balance), 0)), abs(coalesce(corr(daf_payment, account_credit_amount), 0)), abs(coalesce(corr(daf_payment, payment_on_big_event), 0)), abs(coalesce(corr(daf_payment, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(daf_payment, is_teacher_referred), 0)), abs(coalesce(corr(daf_payment, is_teacher), 0)), abs(coalesce(corr(daf_payment, is_monthly_donor), 0)), abs(coalesce(corr(daf_payment, major_gift_donor), 0))) FROM gift_records
UNION ALL
SELECT 'gift_is_projects_first', 12, greatest(abs(coalesce(corr(gift_is_projects_first, donation_n), 0)), abs(coalesce(corr(gift_is_projects_first, payment_amount), 0)), abs(coalesce(corr(gift_is_projects_first, green_payment_amount), 0)), abs(coalesce(corr(gift_is_projects_first, account_credit_balance), 0)), abs(coalesce(corr(gift_is_projects_first, account_credit_amount), 0)), abs(coalesce(corr(gift_is_projects_first, payment_on_big_event), 0)), abs(coalesce(corr(gift_is_projects_first, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(gift_is_projects_first, is_teacher_referred), 0)), abs(coalesce(corr(gift_is_projects_first, is_teacher), 0)), abs(coalesce(corr(gift_is_projects_first, is_monthly_donor), 0)), abs(coalesce(corr(gift_is_projects_first, major_gift_donor), 0)), abs(coalesce(corr(gift_is_projects_first, daf_payment), 0))) FROM gift_records
UNION ALL
SELECT 'gift_is_projects_last', 13, greatest(abs(coalesce(corr(gift_is_projects_last, donation_n), 0)), abs(coalesce(corr(gift_is_projects_last, payment_amount), 0)), abs(coalesce(corr(gift_is_projects_last, green_payment_amount), 0)), abs(coalesce(corr(gift_is_projects_last, account_credit_balance), 0)), abs(coalesce(corr(gift_is_projects_last, account_credit_amount), 0)), abs(coalesce(corr(gift_is_projects_last, payment_on_big_event), 0)), abs(coalesce(corr(gift_is_projects_last, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(gift_is_projects_last, is_teacher_referred), 0)), abs(coalesce(corr(gift_is_projects_last, is_teacher), 0)), abs(coalesce(corr(gift_is_projects_last, is_monthly_donor), 0)), abs(coalesce(corr(gift_is_projects_last, major_gift_donor), 0)), abs(coalesce(corr(gift_is_projects_last, daf_payment), 0)), abs(coalesce(corr(gift_is_projects_last, gift_is_projects_first), 0))) FROM gift_records
UNION ALL
SELECT 'gift_card_purchase', 14, greatest(abs(coalesce(corr(gift_card_purchase, donation_n), 0)), abs(coalesce(corr(gift_card_purchase, payment_amount), 0)), abs(coalesce(corr(gift_card_purchase, green_payment_amount), 0)), abs(coalesce(corr(gift_card_purchase, account_credit_balance), 0)), abs(coalesce(corr(gift_card_purchase, account_credit_amount), 0)), abs(coalesce(corr(gift_card_purchase, payment_on_big_event), 0)), abs(coalesce(corr(gift_card_purchase, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(gift_card_purchase, is_teacher_referred), 0)), abs(coalesce(corr(gift_card_purchase, is_teacher), 0)), abs(coalesce(corr(gift_card_purchase, is_monthly_donor), 0)), abs(coalesce(corr(gift_card_purchase, major_gift_donor), 0)), abs(coalesce(corr(gift_card_purchase, daf_payment), 0)), abs(coalesce(corr(gift_card_purchase, gift_is_projects_first), 0)), abs(coalesce(corr(gift_card_purchase, gift_is_projects_last), 0))) FROM gift_records
UNION ALL
SELECT 'optional_donation_rate', 15, greatest(abs(coalesce(corr(optional_donation_rate, donation_n), 0)), abs(coalesce(corr(optional_donation_rate, payment_amount), 0)), abs(coalesce(corr(optional_donation_rate, green_payment_amount), 0)), abs(coalesce(corr(optional_donation_rate, account_credit_balance), 0)), abs(coalesce(corr(optional_donation_rate, account_credit_amount), 0)), abs(coalesce(corr(optional_donation_rate, payment_on_big_event), 0)), abs(coalesce(corr(optional_donation_rate, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(optional_donation_rate, is_teacher_referred), 0)), abs(coalesce(corr(optional_donation_rate, is_teacher), 0)), abs(coalesce(corr(optional_donation_rate, is_monthly_donor), 0)), abs(coalesce(corr(optional_donation_rate, major_gift_donor), 0)), abs(coalesce(corr(optional_donation_rate, daf_payment), 0)), abs(coalesce(corr(optional_donation_rate, gift_is_projects_first), 0)), abs(coalesce(corr(optional_donation_rate, gift_is_projects_last), 0)), abs(coalesce(corr(optional_donation_rate, gift_card_purchase), 0))) FROM gift_records
UNION ALL
SELECT 'match_xyi_multiplier', 16, greatest(abs(coalesce(corr(match_xyi_multiplier, donation_n), 0)), abs(coalesce(corr(match_xyi_multiplier, payment_amount), 0)), abs(coalesce(corr(match_xyi_multiplier, green_payment_amount), 0)), abs(coalesce(corr(match_xyi_multiplier, account_credit_balance), 0)), abs(coalesce(corr(match_xyi_multiplier, account_credit_amount), 0)), abs(coalesce(corr(match_xyi_multiplier, payment_on_big_event), 0)), abs(coalesce(corr(match_xyi_multiplier, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(match_xyi_multiplier, is_teacher_referred), 0)), abs(coalesce(corr(match_xyi_multiplier, is_teacher), 0)), abs(coalesce(corr(match_xyi_multiplier, is_monthly_donor), 0)), abs(coalesce(corr(match_xyi_multiplier, major_gift_donor), 0)), abs(coalesce(corr(match_xyi_multiplier, daf_payment), 0)), abs(coalesce(corr(match_xyi_multiplier, gift_is_projects_first), 0)), abs(coalesce(corr(match_xyi_multiplier, gift_is_projects_last), 0)), abs(coalesce(corr(match_xyi_multiplier, gift_card_purchase), 0)), abs(coalesce(corr(match_xyi_multiplier, optional_donation_rate), 0))) FROM gift_records
UNION ALL
SELECT 'teacher_lifetime_projects_fully_funded', 17, greatest(abs(coalesce(corr(teacher_lifetime_projects_fully_funded, donation_n), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, payment_amount), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, green_payment_amount), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, account_credit_balance), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, account_credit_amount), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, payment_on_big_event), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, is_teacher_referred), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, is_teacher), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, is_monthly_donor), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, major_gift_donor), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, daf_payment), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, gift_is_projects_first), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, gift_is_projects_last), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, gift_card_purchase), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, optional_donation_rate), 0)), abs(coalesce(corr(teacher_lifetime_projects_fully_funded, match_xyi_multiplier), 0))) FROM gift_records
UNION ALL
SELECT 'teacher_lifetime_donations', 18, greatest(abs(coalesce(corr(teacher_lifetime_donations, donation_n), 0)), abs(coalesce(corr(teacher_lifetime_donations, payment_amount), 0)), abs(coalesce(corr(teacher_lifetime_donations, green_payment_amount), 0)), abs(coalesce(corr(teacher_lifetime_donations, account_credit_balance), 0)), abs(coalesce(corr(teacher_lifetime_donations, account_credit_amount), 0)), abs(coalesce(corr(teacher_lifetime_donations, payment_on_big_event), 0)), abs(coalesce(corr(teacher_lifetime_donations, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(teacher_lifetime_donations, is_teacher_referred), 0)), abs(coalesce(corr(teacher_lifetime_donations, is_teacher), 0)), abs(coalesce(corr(teacher_lifetime_donations, is_monthly_donor), 0)), abs(coalesce(corr(teacher_lifetime_donations, major_gift_donor), 0)), abs(coalesce(corr(teacher_lifetime_donations, daf_payment), 0)), abs(coalesce(corr(teacher_lifetime_donations, gift_is_projects_first), 0)), abs(coalesce(corr(teacher_lifetime_donations, gift_is_projects_last), 0)), abs(coalesce(corr(teacher_lifetime_donations, gift_card_purchase), 0)), abs(coalesce(corr(teacher_lifetime_donations, optional_donation_rate), 0)), abs(coalesce(corr(teacher_lifetime_donations, match_xyi_multiplier), 0)), abs(coalesce(corr(teacher_lifetime_donations, teacher_lifetime_projects_fully_funded), 0))) FROM gift_records
UNION ALL
SELECT 'project_got_fully_funded', 19, greatest(abs(coalesce(corr(project_got_fully_funded, donation_n), 0)), abs(coalesce(corr(project_got_fully_funded, payment_amount), 0)), abs(coalesce(corr(project_got_fully_funded, green_payment_amount), 0)), abs(coalesce(corr(project_got_fully_funded, account_credit_balance), 0)), abs(coalesce(corr(project_got_fully_funded, account_credit_amount), 0)), abs(coalesce(corr(project_got_fully_funded, payment_on_big_event), 0)), abs(coalesce(corr(project_got_fully_funded, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(project_got_fully_funded, is_teacher_referred), 0)), abs(coalesce(corr(project_got_fully_funded, is_teacher), 0)), abs(coalesce(corr(project_got_fully_funded, is_monthly_donor), 0)), abs(coalesce(corr(project_got_fully_funded, major_gift_donor), 0)), abs(coalesce(corr(project_got_fully_funded, daf_payment), 0)), abs(coalesce(corr(project_got_fully_funded, gift_is_projects_first), 0)), abs(coalesce(corr(project_got_fully_funded, gift_is_projects_last), 0)), abs(coalesce(corr(project_got_fully_funded, gift_card_purchase), 0)), abs(coalesce(corr(project_got_fully_funded, optional_donation_rate), 0)), abs(coalesce(corr(project_got_fully_funded, match_xyi_multiplier), 0)), abs(coalesce(corr(project_got_fully_funded, teacher_lifetime_projects_fully_funded), 0)), abs(coalesce(corr(project_got_fully_funded, teacher_lifetime_donations), 0))) FROM gift_records
UNION ALL
SELECT 'project_total_cost', 20, greatest(abs(coalesce(corr(project_total_cost, donation_n), 0)), abs(coalesce(corr(project_total_cost, payment_amount), 0)), abs(coalesce(corr(project_total_cost, green_payment_amount), 0)), abs(coalesce(corr(project_total_cost, account_credit_balance), 0)), abs(coalesce(corr(project_total_cost, account_credit_amount), 0)), abs(coalesce(corr(project_total_cost, payment_on_big_event), 0)), abs(coalesce(corr(project_total_cost, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(project_total_cost, is_teacher_referred), 0)), abs(coalesce(corr(project_total_cost, is_teacher), 0)), abs(coalesce(corr(project_total_cost, is_monthly_donor), 0)), abs(coalesce(corr(project_total_cost, major_gift_donor), 0)), abs(coalesce(corr(project_total_cost, daf_payment), 0)), abs(coalesce(corr(project_total_cost, gift_is_projects_first), 0)), abs(coalesce(corr(project_total_cost, gift_is_projects_last), 0)), abs(coalesce(corr(project_total_cost, gift_card_purchase), 0)), abs(coalesce(corr(project_total_cost, optional_donation_rate), 0)), abs(coalesce(corr(project_total_cost, match_xyi_multiplier), 0)), abs(coalesce(corr(project_total_cost, teacher_lifetime_projects_fully_funded), 0)), abs(coalesce(corr(project_total_cost, teacher_lifetime_donations), 0)), abs(coalesce(corr(project_total_cost, project_got_fully_funded), 0))) FROM gift_records
UNION ALL
SELECT 'is_classroom_essentials_list', 21, greatest(abs(coalesce(corr(is_classroom_essentials_list, donation_n), 0)), abs(coalesce(corr(is_classroom_essentials_list, payment_amount), 0)), abs(coalesce(corr(is_classroom_essentials_list, green_payment_amount), 0)), abs(coalesce(corr(is_classroom_essentials_list, account_credit_balance), 0)), abs(coalesce(corr(is_classroom_essentials_list, account_credit_amount), 0)), abs(coalesce(corr(is_classroom_essentials_list, payment_on_big_event), 0)), abs(coalesce(corr(is_classroom_essentials_list, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(is_classroom_essentials_list, is_teacher_referred), 0)), abs(coalesce(corr(is_classroom_essentials_list, is_teacher), 0)), abs(coalesce(corr(is_classroom_essentials_list, is_monthly_donor), 0)), abs(coalesce(corr(is_classroom_essentials_list, major_gift_donor), 0)), abs(coalesce(corr(is_classroom_essentials_list, daf_payment), 0)), abs(coalesce(corr(is_classroom_essentials_list, gift_is_projects_first), 0)), abs(coalesce(corr(is_classroom_essentials_list, gift_is_projects_last), 0)), abs(coalesce(corr(is_classroom_essentials_list, gift_card_purchase), 0)), abs(coalesce(corr(is_classroom_essentials_list, optional_donation_rate), 0)), abs(coalesce(corr(is_classroom_essentials_list, match_xyi_multiplier), 0)), abs(coalesce(corr(is_classroom_essentials_list, teacher_lifetime_projects_fully_funded), 0)), abs(coalesce(corr(is_classroom_essentials_list, teacher_lifetime_donations), 0)), abs(coalesce(corr(is_classroom_essentials_list, project_got_fully_funded), 0)), abs(coalesce(corr(is_classroom_essentials_list, project_total_cost), 0))) FROM gift_records
UNION ALL
SELECT 'donation_is_anonymous', 22, greatest(abs(coalesce(corr(donation_is_anonymous, donation_n), 0)), abs(coalesce(corr(donation_is_anonymous, payment_amount), 0)), abs(coalesce(corr(donation_is_anonymous, green_payment_amount), 0)), abs(coalesce(corr(donation_is_anonymous, account_credit_balance), 0)), abs(coalesce(corr(donation_is_anonymous, account_credit_amount), 0)), abs(coalesce(corr(donation_is_anonymous, payment_on_big_event), 0)), abs(coalesce(corr(donation_is_anonymous, subscribed_to_marketing_emails), 0)), abs(coalesce(corr(donation_is_anonymous, is_teacher_referred), 0)), abs(coalesce(corr(donation_is_anonymous, is_teacher), 0)), abs(coalesce(corr(donation_is_anonymous, is_monthly_donor), 0)), abs(coalesce(corr(donation_is_anonymous, major_gift_donor), 0)), abs(coalesce(corr(donation_is_anonymous, daf_payment), 0)), abs(coalesce(corr(donation_is_anonymous, gift_is_projects_first), 0)), abs(coalesce(corr(donation_is_anonymous, gift_is_projects_last), 0)), abs(coalesce(corr(donation_is_anonymous, gift_card_purchase), 0)), abs(coalesce(corr(donation_is_anonymous, optional_donation_rate), 0)), abs(coalesce(corr(donation_is_anonymous, match_xyi_multiplier), 0)), abs(coalesce(corr(donation_is_anonymous, teacher_lifetime_projects_fully_funded), 0)), abs(coalesce(corr(donation_is_anonymous, teacher_lifetime_donations), 0)), abs(coalesce(corr(donation_is_anonymous, project_got_fully_funded), 0)), abs(coalesce(corr(donation_is_anonymous, project_total_cost), 0)), abs(coalesce(corr(donation_is_anonymous, is_classroom_essentials_list), 0))) FROM gift_records
)
SELECT feature, CAST(position AS INTEGER) AS position, max_abs_corr_with_earlier,
  CAST(CASE WHEN max_abs_corr_with_earlier > 0.95 THEN 1 ELSE 0 END AS INTEGER) AS dropped FROM m
