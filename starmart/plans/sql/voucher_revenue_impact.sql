-- Monthly gross, discount and net revenue with the discount share of gross.
WITH m AS (
  SELECT strftime(redemption_date, '%Y-%m') AS year_month, COUNT(*) AS redemptions,
         SUM(course_price_at_redemption) AS gross_revenue, SUM(discount_applied) AS total_discount,
         SUM(course_price_at_redemption - discount_applied) AS net_revenue
  FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r WHERE redemption_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
  GROUP BY 1)
SELECT *, CASE WHEN (gross_revenue) = 0 OR (total_discount) IS NULL THEN NULL ELSE CAST((20000 * CAST((total_discount) * 100 AS HUGEINT) + CAST((gross_revenue) * 100 AS HUGEINT)) // (2 * CAST((gross_revenue) * 100 AS HUGEINT)) AS DECIMAL(22,0)) * 0.01 END AS discount_pct FROM m
