-- Vouchers and remaining uses per status and days-to-expiry band, as of 2026-12-15.
WITH d AS (
  SELECT CASE WHEN is_active AND valid_until >= DATE '2026-12-15' THEN 'Active'
              WHEN is_active AND valid_until < DATE '2026-12-15' THEN 'Expired'
              ELSE 'Inactive' END AS voucher_status,
         datediff('day', DATE '2026-12-15', valid_until) AS dte,
         max_uses - current_uses AS rem
  FROM raw_vouchers)
SELECT voucher_status,
       CASE WHEN dte < 0 THEN 'below 0' WHEN dte <= 7 THEN '0-7' WHEN dte <= 30 THEN '8-30'
            WHEN dte <= 90 THEN '31-90' ELSE 'above 90' END AS expiry_band,
       COUNT(*) AS vouchers, CAST(SUM(rem) AS BIGINT) AS remaining_uses
FROM d GROUP BY 1, 2
