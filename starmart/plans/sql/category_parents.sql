-- Each category with its direct parent's name.
SELECT c.category_id, c.category_name, c.parent_category_id, p.category_name AS parent_category_name
FROM raw_categories c LEFT JOIN raw_categories p ON p.category_id = c.parent_category_id
