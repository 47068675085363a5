-- Every voucher change with each redemption of the voucher one to seven days later.
SELECT c.voucher_id, c.changed_at, r.redemption_id, CAST(r.redemption_date - CAST(c.changed_at AS DATE) AS INTEGER)
FROM (SELECT DISTINCT voucher_id, changed_at FROM voucher_changes) c
JOIN (SELECT DISTINCT redemption_id, voucher_id, redemption_date FROM raw_voucher_redemptions) r
  ON r.voucher_id = c.voucher_id AND r.redemption_date - CAST(c.changed_at AS DATE) BETWEEN 1 AND 7
