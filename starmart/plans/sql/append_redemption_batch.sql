-- Existing redemptions plus the pending batch with defaults (created_at = load time, id null).
SELECT redemption_id, voucher_id, student_id, course_id, redemption_date, order_id, order_total, discount_applied, course_price_at_redemption, created_at, CAST(NULL AS TIMESTAMPTZ) AS received_at, CAST(NULL AS VARCHAR) AS promo_channel
FROM raw_voucher_redemptions
UNION ALL
SELECT CAST(NULL AS BIGINT), voucher_id, student_id, course_id, redemption_date, order_id, order_total, discount_applied, course_price_at_redemption, TIMESTAMPTZ '2026-12-15 00:00:00+00', received_at, promo_channel
FROM redemption_batch
