WITH labels AS (
    SELECT stop_name AS label FROM stop_day_counts WHERE stop_name IS NOT NULL
    UNION
    SELECT stop_name FROM period_counts WHERE stop_name IS NOT NULL
),
t AS (SELECT label, regexp_replace(label, '^\s+|\s+$', '', 'g') AS lt FROM labels)
SELECT label,
    CASE WHEN regexp_matches(lt, '^(.*)\[([^\[\]]*)\]$', 's')
         THEN nullif(regexp_replace(regexp_extract(lt, '^(.*)\[([^\[\]]*)\]$', 2, 's'), '^\s+|\s+$', '', 'g'), '') END AS extracted_id,
    CASE WHEN regexp_matches(lt, '^(.*)\[([^\[\]]*)\]$', 's')
         THEN regexp_replace(regexp_extract(lt, '^(.*)\[([^\[\]]*)\]$', 1, 's'), '^\s+|\s+$', '', 'g')
         ELSE lt END AS base_name
FROM t
