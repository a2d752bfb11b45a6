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
t AS (
    SELECT dataset_id, CASE WHEN stop_id IS NOT NULL THEN 'id:' || stop_id ELSE 'name:' || regexp_replace(regexp_replace(lower(stop_name), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') END AS stop_key, start_date, end_date,
        CASE WHEN day_type IN ('saturday', 'sunday') THEN 'weekend' ELSE day_type END AS day_type,
        sum(boardings) AS b, sum(alightings) AS a, sum(ridership) AS r
    FROM periods WHERE measure = 'total' GROUP BY ALL
),
d AS (
    SELECT DISTINCT start_date, end_date, day_type,
        (SELECT count(*) FROM range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x)
         WHERE day_type = 'all' OR (day_type = 'weekday' AND isodow(x) <= 5) OR (day_type = 'weekend' AND isodow(x) >= 6)) AS n
    FROM t
)
SELECT dataset_id, stop_key, day_type, start_date, end_date,
    b / nullif(n, 0) AS avg_daily_boardings, a / nullif(n, 0) AS avg_daily_alightings, r / nullif(n, 0) AS avg_daily_ridership
FROM t JOIN d USING (start_date, end_date, day_type)
