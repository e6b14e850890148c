-- Donors meeting a three-year green giving tier as of 2025-01-01 00:00 UTC.
WITH p AS (
  SELECT p.* FROM payments p
  WHERE p.is_green AND p.received_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND p.received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND p.donor_id IN (SELECT donor_id FROM donor_accounts WHERE NOT coalesce(grant_account, false))
    AND NOT EXISTS (SELECT 1 FROM projects j WHERE j.project_id = p.project_id
                    AND (coalesce(j.sponsor_is_government, false) OR coalesce(upper(j.school_state) = 'PR', false)))),
a AS (
  SELECT donor_id, count(DISTINCT coalesce(donation_id, gift_purchase_id)) AS c, sum(amount) AS s FROM p GROUP BY donor_id)
SELECT donor_id, CAST(c AS BIGINT) AS green_count_3y, CAST(s AS DECIMAL(38, 2)) AS green_amount_3y FROM a
WHERE (c >= 8 AND s >= 100) OR (c >= 4 AND s >= 200) OR (c >= 2 AND s >= 500) OR (c >= 1 AND s >= 1000)
