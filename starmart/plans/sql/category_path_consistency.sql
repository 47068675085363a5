-- Reached categories whose stored level or path differ from the computed ones.
WITH RECURSIVE t AS (
  SELECT category_id, category_name, parent_category_id, 1 AS level, [category_id] AS ids,
         [category_name] AS names
  FROM raw_categories WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, c.category_name, c.parent_category_id, t.level + 1,
         list_append(t.ids, c.category_id), list_append(t.names, c.category_name)
  FROM raw_categories c JOIN t ON c.parent_category_id = t.category_id)
SELECT t.category_id, c.level AS stored_level, CAST(t.level AS INTEGER) AS computed_level,
       c.path AS stored_path, '/' || array_to_string(t.ids, '/') || '/' AS computed_path
FROM t JOIN raw_categories c ON c.category_id = t.category_id
WHERE c.level IS DISTINCT FROM t.level OR c.path IS DISTINCT FROM '/' || array_to_string(t.ids, '/') || '/'
