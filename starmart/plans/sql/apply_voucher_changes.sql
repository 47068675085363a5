-- Voucher table after upserting the latest change per voucher (load time 2026-12-15).
WITH d AS (SELECT DISTINCT * FROM voucher_changes),
n AS (SELECT voucher_id, unnest(arg_max({'voucher_code': voucher_code, 'voucher_type': voucher_type, 'discount_type': discount_type, 'discount_value': discount_value, 'max_uses': max_uses, 'current_uses': current_uses, 'min_order_value': min_order_value, 'valid_from': valid_from, 'valid_until': valid_until, 'is_active': is_active}, changed_at)) FROM d GROUP BY voucher_id)
SELECT COALESCE(v.voucher_id, n.voucher_id) AS voucher_id, CASE WHEN n.voucher_id IS NOT NULL THEN n.voucher_code ELSE v.voucher_code END AS voucher_code, CASE WHEN n.voucher_id IS NOT NULL THEN n.voucher_type ELSE v.voucher_type END AS voucher_type, CASE WHEN n.voucher_id IS NOT NULL THEN n.discount_type ELSE v.discount_type END AS discount_type, CASE WHEN n.voucher_id IS NOT NULL THEN n.discount_value ELSE v.discount_value END AS discount_value, CASE WHEN n.voucher_id IS NOT NULL THEN n.max_uses ELSE v.max_uses END AS max_uses, CASE WHEN n.voucher_id IS NOT NULL THEN n.current_uses ELSE v.current_uses END AS current_uses, CASE WHEN n.voucher_id IS NOT NULL THEN n.min_order_value ELSE v.min_order_value END AS min_order_value, CASE WHEN n.voucher_id IS NOT NULL THEN n.valid_from ELSE v.valid_from END AS valid_from, CASE WHEN n.voucher_id IS NOT NULL THEN n.valid_until ELSE v.valid_until END AS valid_until, CASE WHEN n.voucher_id IS NOT NULL THEN n.is_active ELSE v.is_active END AS is_active,
       CASE WHEN v.voucher_id IS NULL THEN TIMESTAMPTZ '2026-12-15 00:00:00+00' ELSE v.created_at END AS created_at,
       CASE WHEN v.voucher_id IS NULL THEN TIMESTAMPTZ '2026-12-15 00:00:00+00'
            WHEN n.voucher_id IS NOT NULL AND (v.voucher_code IS DISTINCT FROM n.voucher_code OR v.voucher_type IS DISTINCT FROM n.voucher_type OR v.discount_type IS DISTINCT FROM n.discount_type OR v.discount_value IS DISTINCT FROM n.discount_value OR v.max_uses IS DISTINCT FROM n.max_uses OR v.current_uses IS DISTINCT FROM n.current_uses OR v.min_order_value IS DISTINCT FROM n.min_order_value OR v.valid_from IS DISTINCT FROM n.valid_from OR v.valid_until IS DISTINCT FROM n.valid_until OR v.is_active IS DISTINCT FROM n.is_active) THEN TIMESTAMPTZ '2026-12-15 00:00:00+00'
            ELSE v.updated_at END AS updated_at
FROM raw_vouchers v FULL OUTER JOIN n ON n.voucher_id = v.voucher_id
