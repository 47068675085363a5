-- Vouchers of each type valid on every single day, and the days with the most.
WITH days AS (SELECT voucher_type, UNNEST(generate_series(valid_from, valid_until, INTERVAL 1 DAY)) AS day FROM raw_vouchers WHERE valid_from <= valid_until),
     counts AS (SELECT voucher_type, CAST(day AS DATE) AS day, COUNT(*) AS n FROM days GROUP BY ALL),
     peaks AS (SELECT voucher_type, MAX(n) AS n FROM counts GROUP BY voucher_type)
SELECT t.voucher_type, COALESCE(MAX(p.n), 0), MIN(c.day), COUNT(c.day)
FROM (SELECT DISTINCT voucher_type FROM raw_vouchers) t
LEFT JOIN peaks p ON p.voucher_type IS NOT DISTINCT FROM t.voucher_type
LEFT JOIN counts c ON c.voucher_type IS NOT DISTINCT FROM t.voucher_type AND c.n = p.n
GROUP BY t.voucher_type
