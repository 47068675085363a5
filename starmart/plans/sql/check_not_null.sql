-- Redemption rows without an applied discount.
SELECT redemption_id, voucher_id, student_id, course_id, redemption_date, order_id, order_total, discount_applied, course_price_at_redemption, created_at FROM raw_voucher_redemptions WHERE discount_applied IS NULL
