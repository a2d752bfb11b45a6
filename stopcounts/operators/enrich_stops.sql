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
),
pcur AS (
    SELECT d.* FROM (SELECT DISTINCT * FROM period_counts) d
    JOIN (SELECT dataset_name, src_file, max(loaded_at) AS loaded_at FROM period_counts GROUP BY ALL) l
      USING (dataset_name, src_file, loaded_at)
),
pbounds AS (
    SELECT p.* EXCLUDE (day_type), r.dataset_id, r.ridership_measure AS measure,
        CASE r.reporting_unit
            WHEN 'month' THEN date_trunc('month', p.period_date)::DATE
            WHEN 'fiscal_year' THEN make_date(year(p.period_date) - CASE WHEN month(p.period_date) < 7 THEN 1 ELSE 0 END, 7, 1)
            WHEN 'custom_period' THEN p.period_start END AS start_date,
        CASE r.reporting_unit
            WHEN 'month' THEN last_day(p.period_date)
            WHEN 'fiscal_year' THEN make_date(year(p.period_date) + CASE WHEN month(p.period_date) < 7 THEN 0 ELSE 1 END, 6, 30)
            WHEN 'custom_period' THEN p.period_end END AS end_date,
        CASE WHEN p.day_type IS NULL THEN 'all'
             ELSE CASE lower(regexp_replace(p.day_type, '^\s+|\s+$', '', 'g'))
                 WHEN 'wkdy' THEN 'weekday' WHEN 'sat' THEN 'saturday' WHEN 'sun' THEN 'sunday'
                 ELSE lower(regexp_replace(p.day_type, '^\s+|\s+$', '', 'g')) END END AS day_type
    FROM pcur p JOIN reg r USING (dataset_name)
),
pvalid AS (SELECT * FROM pbounds WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date),
prow_t AS (
    SELECT *,
        nullif(regexp_replace(nfc_normalize(stop_id), '^\s+|\s+$', '', 'g'), '') AS sid0,
        nullif(regexp_replace(nfc_normalize(stop_name), '^\s+|\s+$', '', 'g'), '') AS snm0
    FROM pvalid
),
prow_l AS (
    SELECT *, (sid0 IS NULL AND coalesce(regexp_matches(snm0, '^(.*)\[([^\[\]]*)\]$', 's'), false)) AS from_label FROM prow_t
),
prow AS (
    SELECT dataset_id, src_file, start_date, end_date, day_type, time_band, route_id, direction, trip_id, measure, boardings, alightings, ridership,
        CASE WHEN from_label THEN nullif(regexp_replace(regexp_extract(snm0, '^(.*)\[([^\[\]]*)\]$', 2, 's'), '^\s+|\s+$', '', 'g'), '') ELSE sid0 END AS stop_id,
        CASE WHEN from_label THEN nullif(regexp_replace(regexp_extract(snm0, '^(.*)\[([^\[\]]*)\]$', 1, 's'), '^\s+|\s+$', '', 'g'), '') ELSE snm0 END AS stop_name,
        CASE WHEN stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0) THEN NULL ELSE stop_lat END AS stop_lat,
        CASE WHEN stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0) THEN NULL ELSE stop_lon END AS stop_lon,
        from_label
    FROM prow_l
),
periods AS (
    SELECT dataset_id, src_file, start_date, end_date, day_type, time_band, route_id, direction, trip_id, stop_id, stop_name, stop_lat, stop_lon, measure, boardings, alightings, ridership FROM prow WHERE stop_id IS NOT NULL
    UNION ALL
    SELECT dataset_id, src_file, start_date, end_date, day_type, time_band, route_id, direction, trip_id, stop_id, stop_name, stop_lat, stop_lon, measure, boardings, alightings, ridership FROM prow p
    WHERE p.stop_id IS NULL AND NOT EXISTS (SELECT 1 FROM prow q WHERE q.from_label AND q.dataset_id IS NOT DISTINCT FROM p.dataset_id AND q.src_file IS NOT DISTINCT FROM p.src_file AND q.start_date IS NOT DISTINCT FROM p.start_date AND q.end_date IS NOT DISTINCT FROM p.end_date AND q.day_type IS NOT DISTINCT FROM p.day_type AND q.time_band IS NOT DISTINCT FROM p.time_band AND q.route_id IS NOT DISTINCT FROM p.route_id AND q.direction IS NOT DISTINCT FROM p.direction AND q.trip_id IS NOT DISTINCT FROM p.trip_id AND q.stop_name IS NOT DISTINCT FROM p.stop_name AND q.stop_lat IS NOT DISTINCT FROM p.stop_lat AND q.stop_lon IS NOT DISTINCT FROM p.stop_lon AND q.measure IS NOT DISTINCT FROM p.measure AND q.boardings IS NOT DISTINCT FROM p.boardings AND q.alightings IS NOT DISTINCT FROM p.alightings AND q.ridership IS NOT DISTINCT FROM p.ridership)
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
),
feat_body AS (
    SELECT dataset_name, file_name, line_no,
        regexp_replace(regexp_replace(body, '^\x1e', ''), '^\s+|\s+$', '', 'g') AS text
    FROM stop_features
),
feat_json AS (
    SELECT *, CAST(text AS JSON) AS body_json FROM feat_body
    WHERE json_valid(text) AND json_type(CAST(text AS JSON)) = 'OBJECT'
      AND json_extract_string(CAST(text AS JSON), '$.type') = 'Feature'
),
features AS (
    SELECT dataset_name, file_name, line_no,
        json_extract_string(json_extract(body_json, '$.properties'), list_filter(json_keys(body_json, '$.properties'), lambda k: (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g'), '^[0-9]') THEN '_' ELSE '' END || regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g')) = 'stop_id')[1]) AS stop_id,
        json_extract_string(json_extract(body_json, '$.properties'), list_filter(json_keys(body_json, '$.properties'), lambda k: (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g'), '^[0-9]') THEN '_' ELSE '' END || regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g')) = 'stop_name')[1]) AS stop_name,
        TRY_CAST(json_extract_string(json_extract(body_json, '$.properties'), list_filter(json_keys(body_json, '$.properties'), lambda k: (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g'), '^[0-9]') THEN '_' ELSE '' END || regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g')) = 'avg_wkdy_ons')[1]) AS DOUBLE) AS avg_wkdy_ons,
        TRY_CAST(json_extract_string(json_extract(body_json, '$.properties'), list_filter(json_keys(body_json, '$.properties'), lambda k: (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g'), '^[0-9]') THEN '_' ELSE '' END || regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g')) = 'avg_wkdy_offs')[1]) AS DOUBLE) AS avg_wkdy_offs,
        CAST(try_strptime(json_extract_string(json_extract(body_json, '$.properties'), list_filter(json_keys(body_json, '$.properties'), lambda k: (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g'), '^[0-9]') THEN '_' ELSE '' END || regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g')) = 'period_start')[1]), '%Y-%m-%d') AS DATE) AS period_start,
        CAST(try_strptime(json_extract_string(json_extract(body_json, '$.properties'), list_filter(json_keys(body_json, '$.properties'), lambda k: (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g'), '^[0-9]') THEN '_' ELSE '' END || regexp_replace(regexp_replace(lower(k), '[ &().\-/]', '_', 'g'), '["'']', '', 'g')) = 'period_end')[1]), '%Y-%m-%d') AS DATE) AS period_end,
        CASE WHEN json_extract_string(body_json, '$.geometry.type') = 'Point' THEN TRY_CAST(json_extract(body_json, '$.geometry.coordinates[0]') AS DOUBLE) END AS lon,
        CASE WHEN json_extract_string(body_json, '$.geometry.type') = 'Point' THEN TRY_CAST(json_extract(body_json, '$.geometry.coordinates[1]') AS DOUBLE) END AS lat
    FROM feat_json
),
fk AS (
    SELECT r.dataset_id, f.stop_id, f.stop_name, f.lat AS stop_lat, f.lon AS stop_lon, f.period_start AS start_date,
        f.period_end AS end_date, 'weekday' AS day_type, f.avg_wkdy_ons AS boardings, f.avg_wkdy_offs AS alightings
    FROM features f JOIN reg r USING (dataset_name)
),
feats_t AS (
    SELECT *,
        nullif(regexp_replace(nfc_normalize(stop_id), '^\s+|\s+$', '', 'g'), '') AS sid0,
        nullif(regexp_replace(nfc_normalize(stop_name), '^\s+|\s+$', '', 'g'), '') AS snm0
    FROM fk
),
feats_l AS (
    SELECT *, (sid0 IS NULL AND coalesce(regexp_matches(snm0, '^(.*)\[([^\[\]]*)\]$', 's'), false)) AS from_label FROM feats_t
),
feats AS (
    SELECT dataset_id, start_date, end_date, day_type, boardings, alightings,
        CASE WHEN from_label THEN nullif(regexp_replace(regexp_extract(snm0, '^(.*)\[([^\[\]]*)\]$', 2, 's'), '^\s+|\s+$', '', 'g'), '') ELSE sid0 END AS stop_id,
        CASE WHEN from_label THEN nullif(regexp_replace(regexp_extract(snm0, '^(.*)\[([^\[\]]*)\]$', 1, 's'), '^\s+|\s+$', '', 'g'), '') ELSE snm0 END AS stop_name,
        CASE WHEN stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0) THEN NULL ELSE stop_lat END AS stop_lat,
        CASE WHEN stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0) THEN NULL ELSE stop_lon END AS stop_lon,
        from_label
    FROM feats_l
),
feed AS (
    SELECT r.dataset_id, f.stop_id, f.stop_name, f.stop_lat, f.stop_lon
    FROM feed_stops f JOIN reg r
      ON f.gtfs_dataset_name = r.gtfs_dataset_name AND f.snapshot_date = r.gtfs_snapshot_date
    WHERE f.location_type = 0
),
srows AS (
    SELECT *, CASE WHEN stop_id IS NOT NULL THEN 'id:' || stop_id ELSE 'name:' || regexp_replace(regexp_replace(lower(stop_name), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') END AS stop_key FROM (
        SELECT dataset_id, stop_id, stop_name, stop_lat, stop_lon FROM clean
        UNION ALL SELECT dataset_id, stop_id, stop_name, stop_lat, stop_lon FROM periods
        UNION ALL SELECT dataset_id, stop_id, stop_name, stop_lat, stop_lon FROM wide
        UNION ALL SELECT dataset_id, stop_id, NULL, stop_lat, stop_lon FROM taps
        UNION ALL SELECT dataset_id, stop_id, stop_name, stop_lat, stop_lon FROM feats)
),
fnames AS (
    SELECT dataset_id, 'name:' || regexp_replace(regexp_replace(lower(nfc_normalize(stop_name)), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS stop_key, count(*) AS n, min(stop_id) AS sid
    FROM feed GROUP BY ALL
),
keyed AS (
    SELECT r.*, CASE WHEN starts_with(r.stop_key, 'id:') THEN substr(r.stop_key, 4) WHEN fn.n = 1 THEN fn.sid END AS final_id
    FROM srows r LEFT JOIN fnames fn USING (dataset_id, stop_key)
    WHERE r.stop_key IS NOT NULL
),
g AS (
    SELECT dataset_id, CASE WHEN final_id IS NOT NULL THEN 'id:' || final_id ELSE stop_key END AS final_key,
        any_value(final_id) AS stop_id, min(stop_name) AS agency_name,
        count(DISTINCT (stop_lat, stop_lon)) FILTER (WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL) AS n_pairs,
        min(stop_lat) FILTER (WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL) AS lat,
        min(stop_lon) FILTER (WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL) AS lon,
        list_sort(list_distinct(list(stop_key))) AS merged_keys
    FROM keyed GROUP BY 1, 2
),
resolved AS (
    SELECT g.dataset_id, g.final_key, g.stop_id, coalesce(g.agency_name, f.stop_name) AS stop_name,
        CASE WHEN g.n_pairs = 1 THEN g.lat ELSE f.stop_lat END AS stop_lat,
        CASE WHEN g.n_pairs = 1 THEN g.lon ELSE f.stop_lon END AS stop_lon,
        (g.agency_name IS NULL AND f.stop_name IS NOT NULL) AS name_from_feed,
        (g.n_pairs <> 1 AND f.stop_lat IS NOT NULL) AS coords_from_feed,
        g.merged_keys
    FROM g LEFT JOIN feed f ON f.dataset_id = g.dataset_id AND f.stop_id = g.stop_id
)
SELECT * FROM resolved
