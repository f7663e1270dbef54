SELECT *,
       100 * (total_rows - (SELECT count(DISTINCT (tpep_pickup_datetime, passenger_count, trip_distance, fare_amount))
                            FROM trips)) / nullif(total_rows, 0) AS duplicate_pct,
       (SELECT count(*) FROM zones) AS zone_rows
FROM (
    SELECT source_column AS column_name, data_type, missing_count,
           100 * missing_count / nullif(row_count, 0) AS missing_pct, row_count AS total_rows
    FROM layout_columns
    WHERE layout = 'trips'
)
