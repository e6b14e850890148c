-- Donors who gave in the 24 months before 2025-01-01 or were on the monthly program then.
SELECT donor_id, DATE '2025-01-01' AS as_of FROM (
  SELECT donor_id FROM gift_records WHERE payment_date >= DATE '2023-01-01' AND payment_date < DATE '2025-01-01'
  UNION
  SELECT donor_id FROM subscriptions
  WHERE CAST(timezone('UTC', joined_at) AS DATE) < DATE '2025-01-01'
    AND (retired_at IS NULL OR CAST(timezone('UTC', retired_at) AS DATE) >= DATE '2023-01-01')
) WHERE donor_id IS NOT NULL
