WITH reg AS (
    SELECT *, upper(substr(sha1(dataset_name), 1, 16)) AS dataset_id FROM ridership_submissions
),
hol AS (
    SELECT DISTINCT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL
),
cur AS (
    SELECT d.* FROM (SELECT DISTINCT * FROM stop_day_counts) d
    JOIN (SELECT dataset_name, src_file, max(loaded_at) AS loaded_at FROM stop_day_counts GROUP BY ALL) l
      USING (dataset_name, src_file, loaded_at)
),
texts AS (
    SELECT c.*, r.dataset_id,
        nullif(regexp_replace(nfc_normalize(c.stop_id), '^\s+|\s+$', '', 'g'), '') AS sid0,
        nullif(regexp_replace(nfc_normalize(c.stop_name), '^\s+|\s+$', '', 'g'), '') AS snm0
    FROM cur c LEFT JOIN reg r USING (dataset_name)
),
labels AS (
    SELECT *, (sid0 IS NULL AND coalesce(regexp_matches(snm0, '^(.*)\[([^\[\]]*)\]$', 's'), false)) AS from_label
    FROM texts
),
fixed AS (
    SELECT *,
        CASE WHEN from_label
             THEN nullif(regexp_replace(regexp_extract(snm0, '^(.*)\[([^\[\]]*)\]$', 2, 's'), '^\s+|\s+$', '', 'g'), '')
             ELSE sid0 END AS sid,
        CASE WHEN from_label
             THEN nullif(regexp_replace(regexp_extract(snm0, '^(.*)\[([^\[\]]*)\]$', 1, 's'), '^\s+|\s+$', '', 'g'), '')
             ELSE snm0 END AS snm
    FROM labels
),
checked AS (
    SELECT *,
        CASE WHEN dataset_id IS NULL THEN 'unknown_dataset'
             WHEN service_date IS NULL THEN 'no_date'
             WHEN regexp_replace(point_role, '^\s+|\s+$', '', 'g') = 'T' THEN 'time_point'
             WHEN sid IS NULL AND snm IS NULL THEN 'no_stop'
             WHEN boardings < 0 OR alightings < 0 OR ridership < 0 THEN 'negative_count'
        END AS reason,
        (stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0)) AS bad_xy
    FROM fixed
),
clean AS (
    SELECT dataset_id, dataset_name, src_file, src_line, service_date,
        CASE WHEN service_date IN (SELECT holiday_date FROM hol) THEN 'holiday'
             WHEN isodow(service_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
        route_id, route_name, direction, trip_id, sid AS stop_id, snm AS stop_name,
        CASE WHEN bad_xy THEN NULL ELSE stop_lat END AS stop_lat,
        CASE WHEN bad_xy THEN NULL ELSE stop_lon END AS stop_lon,
        boardings, alightings, ridership
    FROM checked WHERE reason IS NULL
)
SELECT c.dataset_id, c.src_file, c.src_line, r.organization_name, r.service_name
FROM clean c LEFT JOIN reg r USING (dataset_id)
