-- Student emails colliding once case and outer white space are ignored.
SELECT lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS email_key, COUNT(*) AS students, MIN(student_id) AS first_student_id
FROM raw_students WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
