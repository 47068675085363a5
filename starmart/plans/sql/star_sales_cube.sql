-- Sales for every subset of year, category, country and voucher type.
SELECT concat_ws(',', CASE WHEN GROUPING(year) = 0 THEN 'year' END, CASE WHEN GROUPING(category) = 0 THEN 'category' END,
                 CASE WHEN GROUPING(country) = 0 THEN 'country' END, CASE WHEN GROUPING(voucher_type) = 0 THEN 'voucher_type' END) AS grouped_by,
       year, category, country, voucher_type, COUNT(*) AS redemptions, COUNT(DISTINCT student_id) AS students,
       SUM(course_price_at_redemption) AS gross_revenue, SUM(discount_applied) AS total_discount
FROM (SELECT YEAR(redemption_date) AS year, r.*, c.category, s.country, v.voucher_type
      FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r JOIN raw_courses c USING (course_id)
      JOIN raw_students s USING (student_id) JOIN raw_vouchers v USING (voucher_id)
      WHERE redemption_date BETWEEN '2020-01-01' AND '2030-12-31')
GROUP BY CUBE (year, category, country, voucher_type)
