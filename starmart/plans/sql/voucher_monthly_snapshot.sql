-- Every redeemed voucher and month from its first redemption to 2026-12.
WITH r AS (SELECT DISTINCT * FROM raw_voucher_redemptions WHERE redemption_date <= '2026-12-31'),
     f AS (SELECT voucher_id, ANY_VALUE(max_uses) AS max_uses, date_trunc('month', MIN(redemption_date)) AS first FROM r JOIN raw_vouchers USING (voucher_id) GROUP BY 1),
     m AS (SELECT voucher_id, max_uses, UNNEST(generate_series(first, DATE '2026-12-01', INTERVAL 1 MONTH)) AS m FROM f)
SELECT m.voucher_id, strftime(m.m, '%Y-%m'), COUNT(r.redemption_id) FILTER (r.redemption_date >= m.m),
       COUNT(r.redemption_id), COALESCE(SUM(r.discount_applied), 0), ANY_VALUE(max_uses) - COUNT(r.redemption_id)
FROM m LEFT JOIN r ON r.voucher_id = m.voucher_id AND r.redemption_date < m.m + INTERVAL 1 MONTH
GROUP BY m.voucher_id, m.m
