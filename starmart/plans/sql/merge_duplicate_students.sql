-- One row per person: accounts that share an email, outer blanks and case aside.
WITH k AS (SELECT *, MIN(student_id) OVER (PARTITION BY lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) AS into_id FROM raw_students),
     p AS (SELECT into_id, MIN(registration_date) AS since, BOOL_OR(is_active) AS active, COUNT(*) AS accounts FROM k GROUP BY 1),
     u AS (SELECT into_id, COUNT(*) AS n, SUM(discount_applied) AS saved FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) JOIN k USING (student_id) GROUP BY 1)
SELECT p.into_id, s.email, since, active, accounts, COALESCE(n, 0), saved
FROM p JOIN raw_students s ON s.student_id = p.into_id LEFT JOIN u ON u.into_id = p.into_id
