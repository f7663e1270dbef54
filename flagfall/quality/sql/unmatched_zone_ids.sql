SELECT trip_end, location_id, count(*) AS trip_count, sum(total_amount) AS total_revenue_usd,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT 'pickup' AS trip_end, pulocationid AS location_id, * FROM kept_trips
    UNION ALL SELECT 'dropoff', dolocationid, * FROM kept_trips
)
ANTI JOIN zones ON locationid = location_id
GROUP BY ALL
