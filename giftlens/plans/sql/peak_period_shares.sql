-- Concentration in the top calendar month and quarter (years pooled) and entropy over months.
WITH h AS (SELECT * FROM gift_records WHERE payment_date < DATE '2025-01-01'),
t AS (SELECT donor_id, sum(payment_amount) AS tot, count(*) AS n FROM h GROUP BY donor_id),
mo AS (SELECT donor_id, month(payment_date) AS m, sum(payment_amount) AS a, count(*) AS k FROM h GROUP BY ALL),
qu AS (SELECT donor_id, quarter(payment_date) AS q, sum(payment_amount) AS a FROM h GROUP BY ALL),
mm AS (SELECT mo.donor_id, max(a) AS top_m, -sum((k / t.n) * ln(k / t.n + 1e-9)) AS ent FROM mo JOIN t USING (donor_id) GROUP BY mo.donor_id),
qq AS (SELECT donor_id, max(a) AS top_q FROM qu GROUP BY donor_id)
SELECT t.donor_id, mm.top_m / (t.tot + 1e-9) AS pct_amount_in_top_month, qq.top_q / (t.tot + 1e-9) AS pct_amount_in_top_quarter,
  CASE WHEN t.n > 1 THEN mm.ent END AS entropy_gift_month
FROM t JOIN mm USING (donor_id) JOIN qq USING (donor_id)
