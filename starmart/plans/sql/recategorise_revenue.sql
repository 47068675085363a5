-- Revenue per category before and after the courses' latest changes, and what moved.
WITH sold AS (SELECT course_id, COUNT(*) AS n, SUM(course_price_at_redemption) AS revenue FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) GROUP BY course_id),
     latest AS (SELECT course_id, category FROM course_changes
                QUALIFY ROW_NUMBER() OVER (PARTITION BY course_id ORDER BY changed_at DESC, course_name DESC NULLS LAST, course_code DESC NULLS LAST, category DESC NULLS LAST) = 1),
     c AS (SELECT course_id, r.category AS old, COALESCE(l.category, r.category) AS new, COALESCE(n, 0) AS n, COALESCE(revenue, 0) AS revenue
           FROM raw_courses r FULL JOIN latest l USING (course_id) LEFT JOIN sold USING (course_id)),
     names AS (SELECT old AS category FROM c WHERE old IS NOT NULL UNION SELECT new FROM c)
SELECT category, COALESCE(SUM(n) FILTER (old = category), 0), COALESCE(SUM(revenue) FILTER (old = category), 0),
       COALESCE(SUM(revenue) FILTER (new = category AND old IS DISTINCT FROM category), 0), COALESCE(SUM(revenue) FILTER (old = category AND new <> category), 0),
       COALESCE(SUM(n) FILTER (new = category), 0), COALESCE(SUM(revenue) FILTER (new = category), 0)
FROM names JOIN c ON c.old = names.category OR c.new = names.category GROUP BY category
