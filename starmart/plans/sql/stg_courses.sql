-- The declared columns of raw_courses.
SELECT course_id, course_name, course_code, category, subcategory, instructor_name, price, currency, duration_hours, difficulty_level, is_published, created_at, updated_at, category_id, subcategory_id, instructor_id FROM raw_courses
