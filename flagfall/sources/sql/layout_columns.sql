-- Every column of every layout, with its type under Spark's name and its missing values.
WITH described AS (
    SELECT 'trips_legacy' AS layout, column_name, column_type FROM (DESCRIBE SELECT * FROM trips_legacy)
    UNION ALL SELECT 'trips', column_name, column_type FROM (DESCRIBE SELECT * FROM trips)
    UNION ALL SELECT 'trips_recent', column_name, column_type FROM (DESCRIBE SELECT * FROM trips_recent)
),
texts AS (
    SELECT 'trips_legacy' AS layout, COLUMNS(*)::VARCHAR FROM trips_legacy
    UNION ALL BY NAME SELECT 'trips' AS layout, COLUMNS(*)::VARCHAR FROM trips
    UNION ALL BY NAME SELECT 'trips_recent' AS layout, COLUMNS(*)::VARCHAR FROM trips_recent
),
present AS (
    SELECT layout, column_name, count(*) AS present_count
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE layout) INTO NAME column_name VALUE cell)
    WHERE cell NOT IN ('nan', '-nan')
    GROUP BY ALL
)
SELECT layout, column_name AS source_column,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       coalesce(records, 0) AS row_count,
       row_count - coalesce(present_count, 0) AS missing_count
FROM described
LEFT JOIN present USING (layout, column_name)
LEFT JOIN (SELECT layout, count(*) AS records FROM texts GROUP BY ALL) USING (layout)
