-- Redemptions whose lag exceeds their voucher's mean lag by more than three standard deviations.
WITH r AS (SELECT DISTINCT redemption_id, voucher_id, redemption_date, created_at,
                  CAST(created_at AS DATE) - redemption_date AS lag_days FROM raw_voucher_redemptions),
     l AS (SELECT voucher_id, AVG(lag_days) + 3 * STDDEV_SAMP(lag_days) AS limit_days FROM r GROUP BY voucher_id HAVING MIN(lag_days) < MAX(lag_days))
SELECT redemption_id, voucher_id, redemption_date, created_at, lag_days, limit_days FROM r JOIN l USING (voucher_id)
WHERE lag_days > 0 AND lag_days > limit_days
