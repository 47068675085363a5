-- Courses whose node's stored path starts with '/1/'.
SELECT c.course_id, c.course_name, COALESCE(c.subcategory_id, c.category_id) AS category_id
FROM raw_courses c
WHERE COALESCE(c.subcategory_id, c.category_id) IN
      (SELECT category_id FROM raw_categories WHERE starts_with(path, '/1/'))
