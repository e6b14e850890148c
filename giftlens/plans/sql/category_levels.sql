-- key: feature, level
-- Levels of each categorical gift column after filling NULL with 'missing'.
SELECT 'project_category' AS feature, coalesce(project_category, 'missing') AS level, CAST(count(*) AS BIGINT) AS n FROM gift_records GROUP BY 2
UNION ALL
SELECT 'project_grade' AS feature, coalesce(project_grade, 'missing') AS level, CAST(count(*) AS BIGINT) AS n FROM gift_records GROUP BY 2
UNION ALL
SELECT 'sty_status' AS feature, coalesce(sty_status, 'missing') AS level, CAST(count(*) AS BIGINT) AS n FROM gift_records GROUP BY 2
UNION ALL
SELECT 'referral_source' AS feature, coalesce(referral_source, 'missing') AS level, CAST(count(*) AS BIGINT) AS n FROM gift_records GROUP BY 2
UNION ALL
SELECT 'referral_medium' AS feature, coalesce(referral_medium, 'missing') AS level, CAST(count(*) AS BIGINT) AS n FROM gift_records GROUP BY 2
UNION ALL
SELECT 'payment_type' AS feature, coalesce(payment_type, 'missing') AS level, CAST(count(*) AS BIGINT) AS n FROM gift_records GROUP BY 2
UNION ALL
SELECT 'is_green_payment' AS feature, coalesce(is_green_payment, 'missing') AS level, CAST(count(*) AS BIGINT) AS n FROM gift_records GROUP BY 2
