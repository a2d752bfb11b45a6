SELECT gtfs_dataset_name, snapshot_date, stop_id, CASE WHEN regexp_matches(pt_geom, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$') THEN {'x': CAST(regexp_extract(pt_geom, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$', 1) AS DOUBLE), 'y': CAST(regexp_extract(pt_geom, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\)\s*$', 2) AS DOUBLE)} END AS geometry FROM feed_stops
