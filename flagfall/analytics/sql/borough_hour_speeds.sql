WITH located AS (FROM kept_trips JOIN zones ON locationid = pulocationid)
SELECT *, median_speed_mph / nullif(night_speed_mph, 0) AS speed_ratio
FROM (
    SELECT borough, isodow(pickup_datetime) > 5 AS is_weekend, pickup_hour, count(*) AS trip_count,
           median(trip_speed_mph) AS median_speed_mph
    FROM located
    GROUP BY ALL
)
LEFT JOIN (SELECT borough, median(trip_speed_mph) AS night_speed_mph FROM located WHERE pickup_hour <= 4 GROUP BY ALL)
USING (borough)
