-- Final per-voucher usage of the redemption stream.
SELECT voucher_id, COUNT(DISTINCT redemption_id) AS redemptions, COUNT(DISTINCT student_id) AS students,
       MIN(redemption_date) AS first_redemption_date, MAX(redemption_date) AS last_redemption_date
FROM raw_voucher_redemptions
GROUP BY 1
