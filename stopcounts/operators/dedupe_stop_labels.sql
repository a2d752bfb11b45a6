WITH rows AS (SELECT DISTINCT * FROM period_counts),
lab AS (
    SELECT *, regexp_replace(regexp_extract(regexp_replace(stop_name, '^\s+|\s+$', '', 'g'), '^(.*)\[([^\[\]]*)\]$', 1, 's'), '^\s+|\s+$', '', 'g') AS base
    FROM rows
    WHERE stop_id IS NULL AND regexp_matches(regexp_replace(stop_name, '^\s+|\s+$', '', 'g'), '^(.*)\[([^\[\]]*)\]$', 's')
)
SELECT * FROM rows p
WHERE NOT (p.stop_id IS NULL AND p.stop_name IS NOT NULL AND EXISTS (
    SELECT 1 FROM lab q WHERE q.base = regexp_replace(p.stop_name, '^\s+|\s+$', '', 'g')
      AND q.dataset_name IS NOT DISTINCT FROM p.dataset_name AND q.src_file IS NOT DISTINCT FROM p.src_file AND q.loaded_at IS NOT DISTINCT FROM p.loaded_at AND q.period_label IS NOT DISTINCT FROM p.period_label AND q.period_date IS NOT DISTINCT FROM p.period_date AND q.period_start IS NOT DISTINCT FROM p.period_start AND q.period_end IS NOT DISTINCT FROM p.period_end AND q.day_type IS NOT DISTINCT FROM p.day_type AND q.time_band IS NOT DISTINCT FROM p.time_band AND q.route_id IS NOT DISTINCT FROM p.route_id AND q.direction IS NOT DISTINCT FROM p.direction AND q.trip_id IS NOT DISTINCT FROM p.trip_id AND q.stop_id IS NOT DISTINCT FROM p.stop_id AND q.stop_lat IS NOT DISTINCT FROM p.stop_lat AND q.stop_lon IS NOT DISTINCT FROM p.stop_lon AND q.boardings IS NOT DISTINCT FROM p.boardings AND q.alightings IS NOT DISTINCT FROM p.alightings AND q.ridership IS NOT DISTINCT FROM p.ridership))
