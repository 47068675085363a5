-- Orders whose repeated total disagrees across lines or with the sum of line net prices.
WITH o AS (
  SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT order_total) AS order_totals,
         MAX(order_total) AS order_total,
         SUM(GREATEST(course_price_at_redemption - COALESCE(discount_applied, 0), 0)) AS line_net_total
  FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) GROUP BY 1)
SELECT order_id, lines, order_totals, order_total, line_net_total,
       order_total - line_net_total AS difference,
       COUNT(*) OVER (PARTITION BY order_total - line_net_total) AS orders_with_difference
FROM o WHERE order_totals > 1 OR order_total <> line_net_total
