-- Redemptions, gross revenue and discounts per day of week (Sunday = 1).
SELECT CAST(dayofweek(redemption_date) + 1 AS INTEGER) AS day_of_week, dayname(redemption_date) AS day_name,
       COUNT(*) AS redemptions, SUM(course_price_at_redemption) AS gross_revenue,
       SUM(discount_applied) AS total_discount
FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r WHERE redemption_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2
