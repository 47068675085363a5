-- Redemption ids stored more than once, with their row counts.
SELECT redemption_id AS value, COUNT(*) AS occurrences FROM raw_voucher_redemptions
WHERE redemption_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
