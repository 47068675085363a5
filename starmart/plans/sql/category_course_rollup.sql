-- Courses directly under and anywhere below each reached category.
WITH RECURSIVE t AS (
  SELECT category_id, category_name, parent_category_id, 1 AS level, [category_id] AS ids,
         [category_name] AS names
  FROM raw_categories WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, c.category_name, c.parent_category_id, t.level + 1,
         list_append(t.ids, c.category_id), list_append(t.names, c.category_name)
  FROM raw_categories c JOIN t ON c.parent_category_id = t.category_id),
d AS (SELECT COALESCE(subcategory_id, category_id) AS category_id, COUNT(*) AS n
      FROM raw_courses GROUP BY 1),
s AS (SELECT unnest(t.ids) AS category_id, d.n FROM t JOIN d ON d.category_id = t.category_id),
st AS (SELECT category_id, SUM(n) AS n FROM s GROUP BY 1)
SELECT t.category_id, t.category_name, CAST(t.level AS INTEGER) AS level,
       COALESCE(d.n, 0) AS direct_courses, CAST(COALESCE(st.n, 0) AS BIGINT) AS subtree_courses
FROM t LEFT JOIN d ON d.category_id = t.category_id LEFT JOIN st ON st.category_id = t.category_id
