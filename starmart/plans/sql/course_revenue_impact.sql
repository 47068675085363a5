-- Purchases, gross revenue and discounts per course name and category.
SELECT c.course_name, c.category, COUNT(*) AS voucher_purchases,
       SUM(r.course_price_at_redemption) AS gross_revenue, SUM(r.discount_applied) AS total_discounts
FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r JOIN raw_courses c ON r.course_id = c.course_id
GROUP BY 1, 2
