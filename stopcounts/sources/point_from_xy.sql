SELECT gtfs_dataset_name, snapshot_date, stop_id, stop_lat, stop_lon,
    CASE WHEN stop_lat IS NOT NULL AND stop_lon IS NOT NULL THEN {'x': stop_lon, 'y': stop_lat} END AS geometry
FROM feed_stops
