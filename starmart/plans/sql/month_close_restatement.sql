-- Net revenue known at the end of each month, and what later arrivals added.
WITH r AS (
  SELECT date_trunc('month', redemption_date) AS m, course_price_at_redemption - discount_applied AS net,
         created_at >= date_trunc('month', redemption_date) + INTERVAL 1 MONTH AS late
  FROM (SELECT DISTINCT * FROM raw_voucher_redemptions)), t AS (
  SELECT strftime(m, '%Y-%m') AS year_month, COUNT(*) FILTER (NOT late) AS closed_redemptions,
         COALESCE(SUM(net) FILTER (NOT late), 0) AS closed, COUNT(*) FILTER (late) AS late_redemptions,
         COALESCE(SUM(net) FILTER (late), 0) AS added FROM r GROUP BY 1)
SELECT year_month, closed_redemptions, closed, late_redemptions, added, closed + added,
       -- In whole hundredths: adding half the divisor before dividing rounds half away from zero.
       CASE WHEN closed <> 0 THEN CAST(SIGN(added) * SIGN(closed) AS DECIMAL(2, 0)) * CAST(
         ((2 * CAST(ABS(added) * 1000000 AS HUGEINT) + CAST(ABS(closed) * 100 AS HUGEINT)) // (2 * CAST(ABS(closed) * 100 AS HUGEINT)))
         AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) END
FROM t
