WITH s AS (
    SELECT dataset_name, file_name, column_position, raw_header,
        regexp_replace(regexp_replace(lower(raw_header), '[ &().\-/]', '_', 'g'), '["'']', '', 'g') AS base
    FROM source_columns
),
n AS (
    SELECT *, CASE WHEN regexp_matches(base, '^[0-9]') THEN '_' || base ELSE base END AS snake_name FROM s
)
SELECT dataset_name, file_name, column_position, raw_header, snake_name,
    count(*) OVER (PARTITION BY dataset_name, file_name, snake_name) > 1 AS collides
FROM n
