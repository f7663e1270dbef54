WITH flows AS (
    SELECT pulocationid, dolocationid, pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough,
           count(*) AS trip_count, sum(total_amount) AS total_revenue_usd, avg(trip_distance) AS avg_distance_miles
    FROM kept_trips
    JOIN zones pickup ON pickup.locationid = pulocationid
    JOIN zones dropoff ON dropoff.locationid = dolocationid
    GROUP BY ALL
)
SELECT there.*, there.trip_count / sum(there.trip_count) OVER (PARTITION BY there.pulocationid) AS origin_share,
       coalesce(back.trip_count, 0) AS return_trips
FROM flows there
LEFT JOIN flows back ON back.pulocationid = there.dolocationid AND back.dolocationid = there.pulocationid
