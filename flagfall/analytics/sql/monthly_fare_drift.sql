WITH sides AS (
    SELECT year_month, fare_amount, true AS is_now FROM kept_trips
    UNION ALL
    SELECT strftime(date_trunc('month', pickup_datetime) + INTERVAL 1 MONTH, '%Y-%m'), fare_amount, false
    FROM kept_trips
),
shares AS (
    SELECT *, count(*) FILTER (is_now) OVER up_to / count(*) FILTER (is_now) OVER whole
              - count(*) FILTER (NOT is_now) OVER up_to / count(*) FILTER (NOT is_now) OVER whole AS difference
    FROM sides
    WINDOW whole AS (PARTITION BY year_month), up_to AS (PARTITION BY year_month ORDER BY fare_amount)
)
SELECT year_month, count(*) FILTER (is_now) AS trip_count, count(*) FILTER (NOT is_now) AS previous_trips,
       max(abs(difference)) AS ks_distance,
       avg(fare_amount) FILTER (is_now) / avg(fare_amount) FILTER (NOT is_now) AS mean_fare_ratio
FROM shares
GROUP BY year_month
HAVING trip_count > 0 AND previous_trips > 0
