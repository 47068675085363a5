-- Every voucher's redemptions as a percentage of its use cap.
WITH r AS (SELECT voucher_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) GROUP BY 1)
SELECT v.voucher_id, v.voucher_code, v.max_uses, COALESCE(r.n, 0) AS redemptions,
       CASE WHEN (v.max_uses) IS NULL OR (v.max_uses) = 0 THEN NULL ELSE CAST((20000 * (COALESCE(r.n, 0)) + (v.max_uses)) // (2 * (v.max_uses)) AS DECIMAL(22,0)) * 0.01 END AS utilization_pct
FROM raw_vouchers v LEFT JOIN r ON r.voucher_id = v.voucher_id
