SELECT airport_id, direction, pickup_hour, zone_name AS airport_name, count(*) AS trip_count,
       sum(total_amount) AS total_revenue_usd, avg(fare_amount) AS avg_fare_usd,
       avg(trip_distance) AS avg_distance_miles, avg(trip_duration_min) AS avg_duration_minutes
FROM (
    SELECT 'from' AS direction, pulocationid AS airport_id, * FROM kept_trips
    UNION ALL SELECT 'to', dolocationid, * FROM kept_trips
)
JOIN zones ON locationid = airport_id AND service_zone = 'Airport'
GROUP BY ALL
