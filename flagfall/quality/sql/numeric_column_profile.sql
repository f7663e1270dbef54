WITH staged AS (
    SELECT 'raw' AS stage, * FROM checked_trips
    UNION ALL SELECT 'kept', * FROM kept_trips
    UNION ALL BY NAME SELECT unnest(['raw', 'kept']) AS stage
),
cells AS (
    SELECT stage,
           unnest(['passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'total_amount']) AS column_name,
           unnest([passenger_count::DOUBLE, trip_distance, fare_amount, tip_amount, total_amount]) AS cell
    FROM staged
)
SELECT stage, column_name, count(v) AS value_count, count(DISTINCT v) AS distinct_count,
       count(*) FILTER (v = 0) AS zero_count, count(*) FILTER (v < 0) AS negative_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS stddev_value
FROM (SELECT *, IF(isfinite(cell), cell, NULL) AS v FROM cells)
GROUP BY ALL
