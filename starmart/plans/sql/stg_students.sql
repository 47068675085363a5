-- The declared columns of raw_students.
SELECT student_id, email, first_name, last_name, country, city, registration_date, is_active, created_at FROM raw_students
