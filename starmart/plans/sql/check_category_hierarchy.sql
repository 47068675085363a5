-- Categories no root reaches, with a reason.
WITH RECURSIVE t AS (
  SELECT category_id, category_name, parent_category_id, 1 AS level, [category_id] AS ids,
         [category_name] AS names
  FROM raw_categories WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, c.category_name, c.parent_category_id, t.level + 1,
         list_append(t.ids, c.category_id), list_append(t.names, c.category_name)
  FROM raw_categories c JOIN t ON c.parent_category_id = t.category_id)
SELECT c.category_id, c.parent_category_id,
       CASE WHEN c.parent_category_id = c.category_id THEN 'self_reference'
            WHEN p.category_id IS NULL THEN 'missing_parent' ELSE 'unreachable' END AS reason
FROM raw_categories c LEFT JOIN raw_categories p ON p.category_id = c.parent_category_id
WHERE c.category_id NOT IN (SELECT category_id FROM t)
