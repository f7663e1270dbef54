WITH held AS (SELECT *, replace(source_column, 'tpep_', '') AS column_name FROM layout_columns),
grid AS (
    SELECT column_name, count(DISTINCT data_type) > 1 AS type_conflict,
           unnest(['trips_legacy', 'trips', 'trips_recent']) AS layout
    FROM held
    GROUP BY column_name
)
SELECT layout, column_name, source_column, data_type, type_conflict, sizes.row_count,
       coalesce(missing_count, sizes.row_count) AS missing_count
FROM grid
JOIN (SELECT DISTINCT layout, row_count FROM held) sizes USING (layout)
LEFT JOIN held USING (layout, column_name)
