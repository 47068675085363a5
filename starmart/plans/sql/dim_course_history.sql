-- One row per course and interval in which its thirteen values held.
WITH states AS (
  SELECT course_id, NULL AS t, ROW(course_name, course_code, category, subcategory, instructor_name, price, currency, duration_hours, difficulty_level, is_published, category_id, subcategory_id, instructor_id) AS v FROM raw_courses
  UNION ALL
  SELECT course_id, changed_at, v FROM (
    SELECT course_id, changed_at, ROW(course_name, course_code, category, subcategory, instructor_name, price, currency, duration_hours, difficulty_level, is_published, category_id, subcategory_id, instructor_id) AS v,
           ROW_NUMBER() OVER (PARTITION BY course_id, changed_at ORDER BY course_name DESC NULLS LAST, course_code DESC NULLS LAST, category DESC NULLS LAST, subcategory DESC NULLS LAST, instructor_name DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST, duration_hours DESC NULLS LAST, difficulty_level DESC NULLS LAST, is_published DESC NULLS LAST, category_id DESC NULLS LAST, subcategory_id DESC NULLS LAST, instructor_id DESC NULLS LAST) AS k
    FROM course_changes) WHERE k = 1),
     marked AS (SELECT *, LAG(v::VARCHAR) OVER w IS DISTINCT FROM v::VARCHAR AS starts FROM states WINDOW w AS (PARTITION BY course_id ORDER BY t NULLS FIRST)),
     versions AS (SELECT *, ROW_NUMBER() OVER w AS version, LEAD(t) OVER w AS until, LEAD(course_id) OVER w IS NULL AS last FROM marked WHERE starts WINDOW w AS (PARTITION BY course_id ORDER BY t NULLS FIRST))
SELECT md5(course_id::VARCHAR), course_id, version, v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10], v[11], v[12], v[13], t, until, last FROM versions
