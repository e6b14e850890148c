-- key: feature
-- Sample variance of each numeric gift column and whether it passes the 0.01 threshold.
SELECT 'donation_n' AS feature, var_samp(donation_n) AS variance, CAST(CASE WHEN var_samp(donation_n) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'payment_amount' AS feature, var_samp(payment_amount) AS variance, CAST(CASE WHEN var_samp(payment_amount) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'green_payment_amount' AS feature, var_samp(green_payment_amount) AS variance, CAST(CASE WHEN var_samp(green_payment_amount) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'account_credit_balance' AS feature, var_samp(account_credit_balance) AS variance, CAST(CASE WHEN var_samp(account_credit_balance) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'account_credit_amount' AS feature, var_samp(account_credit_amount) AS variance, CAST(CASE WHEN var_samp(account_credit_amount) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'payment_on_big_event' AS feature, var_samp(payment_on_big_event) AS variance, CAST(CASE WHEN var_samp(payment_on_big_event) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'subscribed_to_marketing_emails' AS feature, var_samp(subscribed_to_marketing_emails) AS variance, CAST(CASE WHEN var_samp(subscribed_to_marketing_emails) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'is_teacher_referred' AS feature, var_samp(is_teacher_referred) AS variance, CAST(CASE WHEN var_samp(is_teacher_referred) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'is_teacher' AS feature, var_samp(is_teacher) AS variance, CAST(CASE WHEN var_samp(is_teacher) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'is_monthly_donor' AS feature, var_samp(is_monthly_donor) AS variance, CAST(CASE WHEN var_samp(is_monthly_donor) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'major_gift_donor' AS feature, var_samp(major_gift_donor) AS variance, CAST(CASE WHEN var_samp(major_gift_donor) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'daf_payment' AS feature, var_samp(daf_payment) AS variance, CAST(CASE WHEN var_samp(daf_payment) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'gift_is_projects_first' AS feature, var_samp(gift_is_projects_first) AS variance, CAST(CASE WHEN var_samp(gift_is_projects_first) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'gift_is_projects_last' AS feature, var_samp(gift_is_projects_last) AS variance, CAST(CASE WHEN var_samp(gift_is_projects_last) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'gift_card_purchase' AS feature, var_samp(gift_card_purchase) AS variance, CAST(CASE WHEN var_samp(gift_card_purchase) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'optional_donation_rate' AS feature, var_samp(optional_donation_rate) AS variance, CAST(CASE WHEN var_samp(optional_donation_rate) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'match_xyi_multiplier' AS feature, var_samp(match_xyi_multiplier) AS variance, CAST(CASE WHEN var_samp(match_xyi_multiplier) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'teacher_lifetime_projects_fully_funded' AS feature, var_samp(teacher_lifetime_projects_fully_funded) AS variance, CAST(CASE WHEN var_samp(teacher_lifetime_projects_fully_funded) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'teacher_lifetime_donations' AS feature, var_samp(teacher_lifetime_donations) AS variance, CAST(CASE WHEN var_samp(teacher_lifetime_donations) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'project_got_fully_funded' AS feature, var_samp(project_got_fully_funded) AS variance, CAST(CASE WHEN var_samp(project_got_fully_funded) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'project_total_cost' AS feature, var_samp(project_total_cost) AS variance, CAST(CASE WHEN var_samp(project_total_cost) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'is_classroom_essentials_list' AS feature, var_samp(is_classroom_essentials_list) AS variance, CAST(CASE WHEN var_samp(is_classroom_essentials_list) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
UNION ALL
SELECT 'donation_is_anonymous' AS feature, var_samp(donation_is_anonymous) AS variance, CAST(CASE WHEN var_samp(donation_is_anonymous) >= 0.01 THEN 1 ELSE 0 END AS INTEGER) AS kept FROM gift_records
