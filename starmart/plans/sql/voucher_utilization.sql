-- Redemptions and total discount per voucher code, type and discount type.
SELECT v.voucher_code, v.voucher_type, v.discount_type,
       COUNT(*) AS total_redemptions, SUM(r.discount_applied) AS total_discount
FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r JOIN raw_vouchers v ON r.voucher_id = v.voucher_id
GROUP BY 1, 2, 3
