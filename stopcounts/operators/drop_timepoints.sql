SELECT * FROM stop_day_counts
WHERE regexp_replace(point_role, '^\s+|\s+$', '', 'g') IS DISTINCT FROM 'T'
