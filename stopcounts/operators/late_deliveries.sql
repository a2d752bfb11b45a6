WITH d AS (
    SELECT dataset_name, src_file, loaded_at, max(service_date) AS last_service_date FROM stop_day_counts GROUP BY ALL
),
l AS (SELECT dataset_name, src_file, max(loaded_at) AS latest_at FROM stop_day_counts GROUP BY ALL)
SELECT d.dataset_name, d.src_file, d.loaded_at, d.last_service_date,
    CAST(CAST(d.loaded_at AS DATE) - last_day(d.last_service_date) AS INTEGER) AS days_late,
    d.loaded_at < l.latest_at AS superseded
FROM d JOIN l USING (dataset_name, src_file)
WHERE d.last_service_date IS NOT NULL AND CAST(d.loaded_at AS DATE) - last_day(d.last_service_date) > 45
