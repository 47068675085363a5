-- Distinct vouchers and total savings per student full name and country.
SELECT s.first_name || ' ' || s.last_name AS full_name, s.country,
       COUNT(DISTINCT r.voucher_id) AS vouchers_used, SUM(r.discount_applied) AS total_savings
FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r JOIN raw_students s ON r.student_id = s.student_id
GROUP BY 1, 2
