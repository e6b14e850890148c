-- Whether the donor gave on a listed Giving Tuesday (Monday-Wednesday) date before 2025-01-01.
SELECT donor_id, CAST(max(CASE WHEN payment_date IN (
  DATE '2021-11-29', DATE '2021-11-30', DATE '2021-12-01', DATE '2022-11-28', DATE '2022-11-29', DATE '2022-11-30',
  DATE '2023-11-27', DATE '2023-11-28', DATE '2023-11-29', DATE '2024-12-02', DATE '2024-12-03', DATE '2024-12-04',
  DATE '2025-12-01', DATE '2025-12-02', DATE '2025-12-03') THEN 1 ELSE 0 END) AS INTEGER) AS has_given_during_giving_tuesday_before
FROM gift_records WHERE payment_date < DATE '2025-01-01' GROUP BY donor_id
