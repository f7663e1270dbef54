SELECT pickup_datetime, vendorid, pulocationid, dolocationid, trip_distance, fare_amount, route_trips, q1_fare, q3_fare
FROM kept_trips
JOIN (
    SELECT pulocationid, dolocationid, len(sorted) AS route_trips,
           sorted[(route_trips + 3) // 4] AS q1_fare, sorted[(3 * route_trips + 3) // 4] AS q3_fare
    FROM (SELECT pulocationid, dolocationid, list_sort(list(fare_amount)) AS sorted FROM kept_trips GROUP BY ALL)
) USING (pulocationid, dolocationid)
WHERE route_trips >= 10 AND fare_amount > q3_fare + 3 * (q3_fare - q1_fare)
