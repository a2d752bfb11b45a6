WITH feat_body AS (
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
)
SELECT * FROM features
