-- The declared columns of raw_categories.
SELECT category_id, category_name, parent_category_id, level, path, created_at FROM raw_categories
