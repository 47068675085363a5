-- Vouchers after their changes, with all redemptions and those of the new batch.
WITH c AS (SELECT * FROM voucher_changes QUALIFY ROW_NUMBER() OVER (PARTITION BY voucher_id ORDER BY changed_at DESC, voucher_code DESC NULLS LAST, voucher_type DESC NULLS LAST, discount_type DESC NULLS LAST,
             discount_value DESC NULLS LAST, max_uses DESC NULLS LAST, current_uses DESC NULLS LAST, min_order_value DESC NULLS LAST, valid_from DESC NULLS LAST, valid_until DESC NULLS LAST, is_active DESC NULLS LAST) = 1),
     v AS (SELECT c.voucher_id, CASE WHEN o.voucher_id IS NULL THEN 'new'
             WHEN (c.voucher_code, c.voucher_type, c.discount_type, c.discount_value, c.max_uses, c.current_uses, c.min_order_value, c.valid_from, c.valid_until, c.is_active)
               IS NOT DISTINCT FROM (o.voucher_code, o.voucher_type, o.discount_type, o.discount_value, o.max_uses, o.current_uses, o.min_order_value, o.valid_from, o.valid_until, o.is_active)
             THEN 'same' ELSE 'changed' END AS change
           FROM c LEFT JOIN raw_vouchers o ON o.voucher_id = c.voucher_id),
     f AS (SELECT voucher_id, discount_applied, 0 AS added FROM (SELECT DISTINCT * FROM raw_voucher_redemptions)
           UNION ALL SELECT voucher_id, discount_applied, 1 FROM (SELECT DISTINCT * FROM redemption_batch)),
     n AS (SELECT voucher_id, SUM(added) AS added, COUNT(*) AS total, SUM(discount_applied) AS discount FROM f GROUP BY 1),
     s AS (SELECT c.voucher_id, v.change, c.max_uses, c.current_uses, c.valid_until, c.is_active FROM c JOIN v USING (voucher_id)
           UNION ALL SELECT voucher_id, 'same', max_uses, current_uses, valid_until, is_active FROM raw_vouchers WHERE voucher_id NOT IN (SELECT voucher_id FROM c))
SELECT s.voucher_id, change, CASE WHEN is_active AND valid_until >= '2026-12-15' THEN 'Active' WHEN is_active AND valid_until < '2026-12-15' THEN 'Expired' ELSE 'Inactive' END,
       max_uses - current_uses, COALESCE(added, 0), COALESCE(total, 0), discount FROM s LEFT JOIN n USING (voucher_id)
