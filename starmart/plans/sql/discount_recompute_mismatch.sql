-- Redemptions whose discount differs from what the voucher's terms give.
SELECT redemption_id, voucher_id, discount_type, discount_value, course_price_at_redemption, discount_applied,
       expected AS expected_discount, discount_applied - expected AS difference
FROM (SELECT *, CASE discount_type WHEN 'PERCENTAGE' THEN ROUND(CAST(course_price_at_redemption * discount_value AS DECIMAL(20, 4)) * CAST(0.01 AS DECIMAL(3, 2)), 2)
                WHEN 'FIXED_AMOUNT' THEN LEAST(discount_value, course_price_at_redemption)
                WHEN 'FREE' THEN course_price_at_redemption END AS expected
      FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r JOIN raw_vouchers v USING (voucher_id))
WHERE discount_applied <> expected
