-- Capped vouchers whose distinct redemptions or stored uses exceed the cap.
WITH n AS (SELECT voucher_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) GROUP BY 1)
SELECT v.voucher_id, v.voucher_code, v.voucher_type, v.max_uses, v.current_uses,
       COALESCE(n.n, 0) AS redemptions, COALESCE(n.n, 0) - v.max_uses AS redemption_overrun,
       v.current_uses - v.max_uses AS uses_overrun
FROM raw_vouchers v LEFT JOIN n ON n.voucher_id = v.voucher_id
WHERE v.max_uses IS NOT NULL
  AND (COALESCE(n.n, 0) > v.max_uses OR v.current_uses > v.max_uses)
