SELECT gtfs_dataset_name, month_first_day, shape_id, CASE WHEN len(pt_array) >= 2 AND len(list_filter(pt_array, lambda p: p IS NULL OR NOT regexp_matches(p, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$'))) = 0 THEN list_transform(pt_array, lambda p: {'x': CAST(regexp_extract(p, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$', 1) AS DOUBLE), 'y': CAST(regexp_extract(p, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$', 2) AS DOUBLE)}) END AS geometry FROM feed_shapes
