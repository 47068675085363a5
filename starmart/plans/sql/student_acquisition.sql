-- Students per registration month and those whose first redemption came within 30 days.
WITH f AS (SELECT student_id, MIN(redemption_date) AS first_day FROM raw_voucher_redemptions GROUP BY 1),
s AS (
  SELECT CAST(year(s.registration_date) AS INTEGER) AS registration_year,
         CAST(month(s.registration_date) AS INTEGER) AS registration_month,
         COUNT(*) AS students,
         COUNT(*) FILTER (WHERE datediff('day', s.registration_date, f.first_day) BETWEEN 0 AND 30)
           AS acquired_students
  FROM raw_students s LEFT JOIN f ON f.student_id = s.student_id
  GROUP BY 1, 2)
SELECT *, CASE WHEN (students) IS NULL OR (students) = 0 THEN NULL ELSE CAST((20000 * (acquired_students) + (students)) // (2 * (students)) AS DECIMAL(22,0)) * 0.01 END AS acquisition_pct FROM s
