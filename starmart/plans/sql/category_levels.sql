-- Reached categories with their first three level names.
WITH RECURSIVE t AS (
  SELECT category_id, category_name, parent_category_id, 1 AS level, [category_id] AS ids,
         [category_name] AS names
  FROM raw_categories WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, c.category_name, c.parent_category_id, t.level + 1,
         list_append(t.ids, c.category_id), list_append(t.names, c.category_name)
  FROM raw_categories c JOIN t ON c.parent_category_id = t.category_id)
SELECT category_id, names[1] AS category_l1, names[2] AS category_l2, names[3] AS category_l3 FROM t
