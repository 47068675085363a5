-- Share of each category's courses with at least one discounted redemption.
WITH d AS (SELECT DISTINCT course_id FROM raw_voucher_redemptions WHERE discount_applied > 0)
SELECT c.category, COUNT(*) AS total_courses, COUNT(d.course_id) AS discounted_courses,
       CASE WHEN (COUNT(*)) IS NULL OR (COUNT(*)) = 0 THEN NULL ELSE CAST((20000 * (COUNT(d.course_id)) + (COUNT(*))) // (2 * (COUNT(*))) AS DECIMAL(22,0)) * 0.01 END AS pct_courses_discounted
FROM raw_courses c LEFT JOIN d ON d.course_id = c.course_id
GROUP BY 1
