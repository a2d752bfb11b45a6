WITH reg AS (
    SELECT *, upper(substr(sha1(dataset_name), 1, 16)) AS dataset_id FROM ridership_submissions
),
hol AS (
    SELECT DISTINCT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL
),
known AS (SELECT t.*, r.dataset_id FROM fare_taps t JOIN reg r USING (dataset_name)),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tap_id ORDER BY received_at, dataset_id, tapped_at, stop_id, route_id,
            direction, stop_lat, stop_lon, fare_product, device_id) AS rn
        FROM known)
    WHERE rn = 1
),
taps AS (
    SELECT tap_id, dataset_id, tapped_at, received_at, CAST(tapped_at AS DATE) AS service_date,
        nullif(regexp_replace(stop_id, '^\s+|\s+$', '', 'g'), '') AS stop_id,
        nullif(regexp_replace(route_id, '^\s+|\s+$', '', 'g'), '') AS route_id,
        direction,
        CASE WHEN stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0) THEN NULL ELSE stop_lat END AS stop_lat,
        CASE WHEN stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0) THEN NULL ELSE stop_lon END AS stop_lon,
        fare_product, device_id
    FROM firsts
),
tap_days AS (
    SELECT dataset_id, 'id:' || stop_id AS stop_key, service_date,
        CASE WHEN service_date IN (SELECT holiday_date FROM hol) THEN 'holiday'
             WHEN isodow(service_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
        CAST(count(*) AS DOUBLE) AS ridership
    FROM taps WHERE stop_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM tap_days
