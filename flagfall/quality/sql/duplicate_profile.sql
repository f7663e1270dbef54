SELECT copies, count(*) AS key_count, count(*) FILTER (files > 1) AS cross_file_keys,
       key_count * (copies - 1) AS surplus_rows, 100 * surplus_rows / (SELECT count(*) FROM trips) AS surplus_pct
FROM (
    SELECT count(*) AS copies, count(DISTINCT source_file) AS files
    FROM trips
    GROUP BY tpep_pickup_datetime, passenger_count, trip_distance, fare_amount
)
GROUP BY copies
