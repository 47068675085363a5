-- Monthly redemptions and revenue of courses under stored path prefix '/1/'.
WITH sc AS (
  SELECT c.course_id FROM raw_courses c
  JOIN raw_categories k ON k.category_id = COALESCE(c.subcategory_id, c.category_id)
  WHERE starts_with(k.path, '/1/'))
SELECT strftime(redemption_date, '%Y-%m') AS year_month, COUNT(*) AS redemptions,
       SUM(course_price_at_redemption) AS gross_revenue, SUM(discount_applied) AS total_discount
FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r WHERE course_id IN (SELECT course_id FROM sc)
GROUP BY 1
