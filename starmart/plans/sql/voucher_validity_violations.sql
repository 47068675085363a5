-- Distinct redemptions outside their voucher's validity window or minimum order value.
WITH j AS (
  SELECT r.redemption_id, r.voucher_id, r.redemption_date, v.valid_from, v.valid_until,
         r.order_total, v.min_order_value,
         CASE WHEN r.redemption_date < v.valid_from THEN 'before_valid_from'
              WHEN r.redemption_date > v.valid_until THEN 'after_valid_until'
              WHEN r.order_total < v.min_order_value THEN 'below_min_order' END AS reason
  FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r
  JOIN raw_vouchers v ON v.voucher_id = r.voucher_id)
SELECT * FROM j WHERE reason IS NOT NULL
