-- Rejected redemption rows with the first reason that applies.
WITH g AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY redemption_id, voucher_id, student_id, course_id, redemption_date, order_id, order_total, discount_applied, course_price_at_redemption, created_at) AS copy_no FROM raw_voucher_redemptions),
c AS (
  SELECT g.*, CASE
      WHEN copy_no > 1 THEN 'repeated'
      WHEN g.voucher_id NOT IN (SELECT voucher_id FROM raw_vouchers WHERE voucher_id IS NOT NULL) THEN 'unknown_voucher'
      WHEN g.student_id NOT IN (SELECT student_id FROM raw_students WHERE student_id IS NOT NULL) THEN 'unknown_student'
      WHEN g.course_id NOT IN (SELECT course_id FROM raw_courses WHERE course_id IS NOT NULL) THEN 'unknown_course'
      WHEN g.discount_applied IS NULL THEN 'null_discount'
      WHEN g.redemption_date < DATE '2020-01-01' OR g.redemption_date > DATE '2030-12-31'
        THEN 'date_outside_calendar' END AS reason
  FROM g)
SELECT redemption_id, voucher_id, student_id, course_id, redemption_date, order_id, order_total, discount_applied, course_price_at_redemption, created_at, reason FROM c WHERE reason IS NOT NULL
