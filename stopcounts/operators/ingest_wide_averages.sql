WITH reg AS (
    SELECT *, upper(substr(sha1(dataset_name), 1, 16)) AS dataset_id FROM ridership_submissions
),
hol AS (
    SELECT DISTINCT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL
),
wcur AS (
    SELECT d.* FROM (SELECT DISTINCT * FROM wide_stop_averages) d
    JOIN (SELECT dataset_name, src_file, max(loaded_at) AS loaded_at FROM wide_stop_averages GROUP BY ALL) l
      USING (dataset_name, src_file, loaded_at)
),
wk AS (SELECT w.*, r.dataset_id FROM wcur w JOIN reg r USING (dataset_name) WHERE w.period_end >= w.period_start),
wlong AS (
    SELECT dataset_id, src_file, period_start AS start_date, period_end AS end_date, 'weekday' AS day_type, stop_id, stop_name, stop_lat, stop_lon,
        weekday_boardings AS boardings, weekday_alightings AS alightings FROM wk
    UNION ALL
    SELECT dataset_id, src_file, period_start, period_end, 'saturday', stop_id, stop_name, stop_lat, stop_lon,
        saturday_boardings, saturday_alightings FROM wk
    UNION ALL
    SELECT dataset_id, src_file, period_start, period_end, 'sunday', stop_id, stop_name, stop_lat, stop_lon,
        sunday_boardings, sunday_alightings FROM wk
),
wkept AS (SELECT * FROM wlong WHERE boardings IS NOT NULL OR alightings IS NOT NULL),
wide_t AS (
    SELECT *,
        nullif(regexp_replace(nfc_normalize(stop_id), '^\s+|\s+$', '', 'g'), '') AS sid0,
        nullif(regexp_replace(nfc_normalize(stop_name), '^\s+|\s+$', '', 'g'), '') AS snm0
    FROM wkept
),
wide_l AS (
    SELECT *, (sid0 IS NULL AND coalesce(regexp_matches(snm0, '^(.*)\[([^\[\]]*)\]$', 's'), false)) AS from_label FROM wide_t
),
wide AS (
    SELECT dataset_id, src_file, start_date, end_date, day_type, boardings, alightings,
        CASE WHEN from_label THEN nullif(regexp_replace(regexp_extract(snm0, '^(.*)\[([^\[\]]*)\]$', 2, 's'), '^\s+|\s+$', '', 'g'), '') ELSE sid0 END AS stop_id,
        CASE WHEN from_label THEN nullif(regexp_replace(regexp_extract(snm0, '^(.*)\[([^\[\]]*)\]$', 1, 's'), '^\s+|\s+$', '', 'g'), '') ELSE snm0 END AS stop_name,
        CASE WHEN stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0) THEN NULL ELSE stop_lat END AS stop_lat,
        CASE WHEN stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0) THEN NULL ELSE stop_lon END AS stop_lon,
        from_label
    FROM wide_l
)
SELECT dataset_id, src_file, start_date, end_date, day_type, stop_id, stop_name, stop_lat, stop_lon, boardings, alightings FROM wide
