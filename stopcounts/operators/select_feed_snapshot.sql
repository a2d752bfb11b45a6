WITH reg AS (
    SELECT *, upper(substr(sha1(dataset_name), 1, 16)) AS dataset_id FROM ridership_submissions
),
hol AS (
    SELECT DISTINCT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL
),
feed AS (
    SELECT r.dataset_id, f.stop_id, f.stop_name, f.stop_lat, f.stop_lon
    FROM feed_stops f JOIN reg r
      ON f.gtfs_dataset_name = r.gtfs_dataset_name AND f.snapshot_date = r.gtfs_snapshot_date
    WHERE f.location_type = 0
)
SELECT * FROM feed
