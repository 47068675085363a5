-- One row per voucher and interval in which its ten values held.
WITH states AS (
  SELECT voucher_id, NULL AS t, ROW(voucher_code, voucher_type, discount_type, discount_value, max_uses, current_uses, min_order_value, valid_from, valid_until, is_active) AS v FROM raw_vouchers
  UNION ALL
  SELECT voucher_id, changed_at, v FROM (
    SELECT voucher_id, changed_at, ROW(voucher_code, voucher_type, discount_type, discount_value, max_uses, current_uses, min_order_value, valid_from, valid_until, is_active) AS v,
           ROW_NUMBER() OVER (PARTITION BY voucher_id, changed_at ORDER BY voucher_code DESC NULLS LAST, voucher_type DESC NULLS LAST, discount_type DESC NULLS LAST, discount_value DESC NULLS LAST,
             max_uses DESC NULLS LAST, current_uses DESC NULLS LAST, min_order_value DESC NULLS LAST, valid_from DESC NULLS LAST, valid_until DESC NULLS LAST, is_active DESC NULLS LAST) AS k
    FROM voucher_changes) WHERE k = 1),
     marked AS (SELECT *, LAG(v::VARCHAR) OVER w IS DISTINCT FROM v::VARCHAR AS starts FROM states WINDOW w AS (PARTITION BY voucher_id ORDER BY t NULLS FIRST)),
     versions AS (SELECT *, ROW_NUMBER() OVER w AS version, LEAD(t) OVER w AS until, LEAD(voucher_id) OVER w IS NULL AS last FROM marked WHERE starts WINDOW w AS (PARTITION BY voucher_id ORDER BY t NULLS FIRST))
SELECT md5(voucher_id::VARCHAR), voucher_id, version, v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10], t, until, last FROM versions
