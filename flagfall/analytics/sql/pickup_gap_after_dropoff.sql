SELECT pulocationid, pickup_hour, count(*) AS trip_count, count(*) FILTER (gap <= 3600) AS matched_trips,
       avg(gap) FILTER (gap <= 3600) AS avg_gap_seconds
FROM (
    SELECT pulocationid, pickup_hour, (epoch_us(pickup_datetime) - epoch_us(freed_at)) / 1e6 AS gap
    FROM kept_trips
    ASOF LEFT JOIN (SELECT DISTINCT dolocationid AS zone, dropoff_datetime AS freed_at FROM kept_trips)
        ON zone = pulocationid AND pickup_datetime >= freed_at
    WHERE pulocationid IS NOT NULL
)
GROUP BY ALL
