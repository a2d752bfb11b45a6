WITH s AS (SELECT * FROM feed_stops WHERE location_type = 0),
snaps AS (SELECT DISTINCT gtfs_dataset_name, snapshot_date FROM s),
pairs AS (
    SELECT * FROM (SELECT gtfs_dataset_name, snapshot_date AS from_date,
        lead(snapshot_date) OVER (PARTITION BY gtfs_dataset_name ORDER BY snapshot_date) AS to_date FROM snaps)
    WHERE to_date IS NOT NULL
),
a AS (SELECT p.*, s.stop_id, s.stop_name, s.stop_lat, s.stop_lon FROM pairs p JOIN s ON s.gtfs_dataset_name = p.gtfs_dataset_name AND s.snapshot_date = p.from_date),
b AS (SELECT p.*, s.stop_id, s.stop_name, s.stop_lat, s.stop_lon FROM pairs p JOIN s ON s.gtfs_dataset_name = p.gtfs_dataset_name AND s.snapshot_date = p.to_date),
j AS (
    SELECT coalesce(a.gtfs_dataset_name, b.gtfs_dataset_name) AS gtfs_dataset_name,
        coalesce(a.from_date, b.from_date) AS from_date, coalesce(a.to_date, b.to_date) AS to_date,
        coalesce(a.stop_id, b.stop_id) AS stop_id,
        a.stop_id IS NOT NULL AS in_a, b.stop_id IS NOT NULL AS in_b,
        a.stop_name AS an, b.stop_name AS bn,
        2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.stop_lat - a.stop_lat) / 2), 2)
            + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat)) * pow(sin(radians(b.stop_lon - a.stop_lon) / 2), 2)))) AS dist
    FROM a FULL OUTER JOIN b ON a.gtfs_dataset_name = b.gtfs_dataset_name AND a.from_date = b.from_date AND a.stop_id = b.stop_id
)
SELECT gtfs_dataset_name, from_date, to_date, stop_id, 'added' AS change FROM j WHERE NOT in_a
UNION ALL SELECT gtfs_dataset_name, from_date, to_date, stop_id, 'removed' FROM j WHERE NOT in_b
UNION ALL SELECT gtfs_dataset_name, from_date, to_date, stop_id, 'renamed' FROM j WHERE in_a AND in_b AND an <> bn
UNION ALL SELECT gtfs_dataset_name, from_date, to_date, stop_id, 'moved' FROM j WHERE in_a AND in_b AND dist > 10
