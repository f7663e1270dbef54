-- One sweep over all time, which also looks at every midnight.
WITH changes AS (
    SELECT pickup_datetime AS instant, 1 AS change FROM kept_trips
    UNION ALL SELECT dropoff_datetime, -1 FROM kept_trips
    UNION ALL SELECT dropoff_datetime::DATE::TIMESTAMP, 0 FROM kept_trips
)
SELECT instant::DATE AS trip_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM (SELECT instant, sum(change) OVER (ORDER BY instant) AS under_way FROM changes)
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1
