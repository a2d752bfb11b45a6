WITH reg AS (
    SELECT *, upper(substr(sha1(dataset_name), 1, 16)) AS dataset_id FROM ridership_submissions
),
hol AS (
    SELECT DISTINCT holiday_date FROM holiday_dates WHERE holiday_date IS NOT NULL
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
rin AS (
    SELECT dataset_id, CASE WHEN stop_id IS NOT NULL THEN 'id:' || stop_id ELSE 'name:' || regexp_replace(regexp_replace(lower(stop_name), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') END AS stop_key, start_date, end_date, day_type, boardings, alightings, ridership
    FROM periods WHERE measure = 'avg_daily'
    UNION ALL
    SELECT dataset_id, CASE WHEN stop_id IS NOT NULL THEN 'id:' || stop_id ELSE 'name:' || regexp_replace(regexp_replace(lower(stop_name), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') END, start_date, end_date, day_type, boardings, alightings, CAST(NULL AS DOUBLE) FROM wide
    UNION ALL
    SELECT dataset_id, CASE WHEN stop_id IS NOT NULL THEN 'id:' || stop_id ELSE 'name:' || regexp_replace(regexp_replace(lower(stop_name), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') END, start_date, end_date, day_type, boardings, alightings, CAST(NULL AS DOUBLE) FROM feats
),
rsums AS (
    SELECT dataset_id, stop_key, start_date, end_date, day_type,
        sum(boardings) AS b, sum(alightings) AS a, sum(ridership) AS r
    FROM rin GROUP BY ALL
),
nd AS (
    SELECT DISTINCT start_date, end_date,
        (SELECT count(*) FROM range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x) WHERE isodow(x) = 6) AS nsat,
        (SELECT count(*) FROM range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x) WHERE isodow(x) = 7) AS nsun
    FROM rsums
),
ss AS (
    SELECT s.dataset_id, s.stop_key, s.start_date, s.end_date,
        max(CASE WHEN day_type = 'saturday' THEN b END) AS sb, max(CASE WHEN day_type = 'sunday' THEN b END) AS ub,
        max(CASE WHEN day_type = 'saturday' THEN a END) AS sa, max(CASE WHEN day_type = 'sunday' THEN a END) AS ua,
        max(CASE WHEN day_type = 'saturday' THEN r END) AS sr, max(CASE WHEN day_type = 'sunday' THEN r END) AS ur
    FROM rsums s WHERE day_type IN ('saturday', 'sunday') GROUP BY ALL
)
SELECT dataset_id, stop_key, day_type, start_date, end_date, b AS avg_daily_boardings, a AS avg_daily_alightings, r AS avg_daily_ridership
FROM rsums WHERE day_type NOT IN ('saturday', 'sunday')
UNION ALL
SELECT ss.dataset_id, ss.stop_key, 'weekend', ss.start_date, ss.end_date,
    CASE WHEN sb IS NULL THEN ub WHEN ub IS NULL THEN sb ELSE (sb * nsat + ub * nsun) / nullif(nsat + nsun, 0) END,
    CASE WHEN sa IS NULL THEN ua WHEN ua IS NULL THEN sa ELSE (sa * nsat + ua * nsun) / nullif(nsat + nsun, 0) END,
    CASE WHEN sr IS NULL THEN ur WHEN ur IS NULL THEN sr ELSE (sr * nsat + ur * nsun) / nullif(nsat + nsun, 0) END
FROM ss JOIN nd USING (start_date, end_date)
