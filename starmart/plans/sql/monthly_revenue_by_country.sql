-- Redemptions, gross revenue and discounts per month and student country.
SELECT strftime(r.redemption_date, '%Y-%m') AS year_month, s.country, COUNT(*) AS redemptions,
       SUM(r.course_price_at_redemption) AS gross_revenue, SUM(r.discount_applied) AS total_discount
FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r JOIN raw_students s ON r.student_id = s.student_id
GROUP BY 1, 2
