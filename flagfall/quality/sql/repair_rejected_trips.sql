WITH usual AS (
    SELECT pulocationid, dolocationid,
           list_sort(list(passenger_count))[(count(*) + 1) // 2] AS usual_passengers,
           list_sort(list(trip_distance))[(count(*) + 1) // 2] AS usual_distance
    FROM kept_trips
    GROUP BY ALL
), repaired AS (
    SELECT *, coalesce(passenger_count = 0, true) AS no_passengers,
           coalesce(trip_distance = 0 OR isnan(trip_distance), true) AS no_distance,
           IF(no_passengers, usual_passengers, passenger_count) AS passengers,
           IF(no_distance, usual_distance, trip_distance) AS distance
    FROM checked_trips JOIN usual USING (pulocationid, dolocationid)
    WHERE NOT is_kept
)
SELECT vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, passengers AS passenger_count,
       distance AS trip_distance, fare_amount, total_amount, source_file,
       concat_ws(',', IF(no_passengers, 'passengers', NULL), IF(no_distance, 'distance', NULL)) AS repaired_fields
FROM repaired
WHERE duration_ok AND amounts_ok AND passengers BETWEEN 1 AND 9 AND distance > 0 AND distance <= 500
  AND TRY_CAST((distance / (trip_duration_min / 60))::VARCHAR AS DECIMAL(18, 2)) <= 100
