SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, borough, count(*) AS trip_count,
       sum(total_amount) AS total_revenue_usd
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           borough, total_amount
    FROM kept_trips JOIN zones ON locationid = pulocationid
)
GROUP BY ALL
