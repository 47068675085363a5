-- Courses found in one order, and their lift.
WITH o AS (SELECT DISTINCT order_id, course_id FROM raw_voucher_redemptions),
     n AS (SELECT course_id, COUNT(*) AS orders FROM o GROUP BY 1)
SELECT a.course_id, b.course_id, COUNT(*), ANY_VALUE(na.orders), ANY_VALUE(nb.orders),
       COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM o) / (ANY_VALUE(na.orders) * ANY_VALUE(nb.orders))::DOUBLE
FROM o a JOIN o b ON a.order_id = b.order_id AND a.course_id < b.course_id
JOIN n na ON na.course_id = a.course_id JOIN n nb ON nb.course_id = b.course_id
GROUP BY 1, 2
