-- The declared columns of raw_divisions.
SELECT division_id, division_name, created_at FROM raw_divisions
