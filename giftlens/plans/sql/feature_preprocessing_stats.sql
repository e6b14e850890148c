-- key: feature
-- Median fill value, then mean and population std of each filled numeric gift column.
SELECT 'donation_n' AS feature, (SELECT median(donation_n) FROM gift_records) AS fill_median, avg(coalesce(donation_n, (SELECT median(donation_n) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(donation_n, (SELECT median(donation_n) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'payment_amount' AS feature, (SELECT median(payment_amount) FROM gift_records) AS fill_median, avg(coalesce(payment_amount, (SELECT median(payment_amount) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(payment_amount, (SELECT median(payment_amount) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'green_payment_amount' AS feature, (SELECT median(green_payment_amount) FROM gift_records) AS fill_median, avg(coalesce(green_payment_amount, (SELECT median(green_payment_amount) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(green_payment_amount, (SELECT median(green_payment_amount) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'account_credit_balance' AS feature, (SELECT median(account_credit_balance) FROM gift_records) AS fill_median, avg(coalesce(account_credit_balance, (SELECT median(account_credit_balance) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(account_credit_balance, (SELECT median(account_credit_balance) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'account_credit_amount' AS feature, (SELECT median(account_credit_amount) FROM gift_records) AS fill_median, avg(coalesce(account_credit_amount, (SELECT median(account_credit_amount) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(account_credit_amount, (SELECT median(account_credit_amount) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'payment_on_big_event' AS feature, (SELECT median(payment_on_big_event) FROM gift_records) AS fill_median, avg(coalesce(payment_on_big_event, (SELECT median(payment_on_big_event) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(payment_on_big_event, (SELECT median(payment_on_big_event) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'subscribed_to_marketing_emails' AS feature, (SELECT median(subscribed_to_marketing_emails) FROM gift_records) AS fill_median, avg(coalesce(subscribed_to_marketing_emails, (SELECT median(subscribed_to_marketing_emails) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(subscribed_to_marketing_emails, (SELECT median(subscribed_to_marketing_emails) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'is_teacher_referred' AS feature, (SELECT median(is_teacher_referred) FROM gift_records) AS fill_median, avg(coalesce(is_teacher_referred, (SELECT median(is_teacher_referred) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(is_teacher_referred, (SELECT median(is_teacher_referred) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'is_teacher' AS feature, (SELECT median(is_teacher) FROM gift_records) AS fill_median, avg(coalesce(is_teacher, (SELECT median(is_teacher) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(is_teacher, (SELECT median(is_teacher) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'is_monthly_donor' AS feature, (SELECT median(is_monthly_donor) FROM gift_records) AS fill_median, avg(coalesce(is_monthly_donor, (SELECT median(is_monthly_donor) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(is_monthly_donor, (SELECT median(is_monthly_donor) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'major_gift_donor' AS feature, (SELECT median(major_gift_donor) FROM gift_records) AS fill_median, avg(coalesce(major_gift_donor, (SELECT median(major_gift_donor) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(major_gift_donor, (SELECT median(major_gift_donor) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'daf_payment' AS feature, (SELECT median(daf_payment) FROM gift_records) AS fill_median, avg(coalesce(daf_payment, (SELECT median(daf_payment) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(daf_payment, (SELECT median(daf_payment) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'gift_is_projects_first' AS feature, (SELECT median(gift_is_projects_first) FROM gift_records) AS fill_median, avg(coalesce(gift_is_projects_first, (SELECT median(gift_is_projects_first) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(gift_is_projects_first, (SELECT median(gift_is_projects_first) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'gift_is_projects_last' AS feature, (SELECT median(gift_is_projects_last) FROM gift_records) AS fill_median, avg(coalesce(gift_is_projects_last, (SELECT median(gift_is_projects_last) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(gift_is_projects_last, (SELECT median(gift_is_projects_last) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'gift_card_purchase' AS feature, (SELECT median(gift_card_purchase) FROM gift_records) AS fill_median, avg(coalesce(gift_card_purchase, (SELECT median(gift_card_purchase) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(gift_card_purchase, (SELECT median(gift_card_purchase) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'optional_donation_rate' AS feature, (SELECT median(optional_donation_rate) FROM gift_records) AS fill_median, avg(coalesce(optional_donation_rate, (SELECT median(optional_donation_rate) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(optional_donation_rate, (SELECT median(optional_donation_rate) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'match_xyi_multiplier' AS feature, (SELECT median(match_xyi_multiplier) FROM gift_records) AS fill_median, avg(coalesce(match_xyi_multiplier, (SELECT median(match_xyi_multiplier) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(match_xyi_multiplier, (SELECT median(match_xyi_multiplier) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'teacher_lifetime_projects_fully_funded' AS feature, (SELECT median(teacher_lifetime_projects_fully_funded) FROM gift_records) AS fill_median, avg(coalesce(teacher_lifetime_projects_fully_funded, (SELECT median(teacher_lifetime_projects_fully_funded) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(teacher_lifetime_projects_fully_funded, (SELECT median(teacher_lifetime_projects_fully_funded) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'teacher_lifetime_donations' AS feature, (SELECT median(teacher_lifetime_donations) FROM gift_records) AS fill_median, avg(coalesce(teacher_lifetime_donations, (SELECT median(teacher_lifetime_donations) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(teacher_lifetime_donations, (SELECT median(teacher_lifetime_donations) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'project_got_fully_funded' AS feature, (SELECT median(project_got_fully_funded) FROM gift_records) AS fill_median, avg(coalesce(project_got_fully_funded, (SELECT median(project_got_fully_funded) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(project_got_fully_funded, (SELECT median(project_got_fully_funded) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'project_total_cost' AS feature, (SELECT median(project_total_cost) FROM gift_records) AS fill_median, avg(coalesce(project_total_cost, (SELECT median(project_total_cost) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(project_total_cost, (SELECT median(project_total_cost) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'is_classroom_essentials_list' AS feature, (SELECT median(is_classroom_essentials_list) FROM gift_records) AS fill_median, avg(coalesce(is_classroom_essentials_list, (SELECT median(is_classroom_essentials_list) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(is_classroom_essentials_list, (SELECT median(is_classroom_essentials_list) FROM gift_records))), 0) AS scale_std FROM gift_records
UNION ALL
SELECT 'donation_is_anonymous' AS feature, (SELECT median(donation_is_anonymous) FROM gift_records) AS fill_median, avg(coalesce(donation_is_anonymous, (SELECT median(donation_is_anonymous) FROM gift_records))) AS scale_mean, coalesce(stddev_pop(coalesce(donation_is_anonymous, (SELECT median(donation_is_anonymous) FROM gift_records))), 0) AS scale_std FROM gift_records
