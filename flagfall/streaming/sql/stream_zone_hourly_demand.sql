SELECT date_trunc('hour', pickup_datetime) AS window_start, pulocationid, count(*) AS trip_count,
       sum(passenger_count)::BIGINT AS passengers, sum(total_amount) AS total_revenue_usd
FROM kept_trips
WHERE pulocationid IS NOT NULL
GROUP BY ALL
