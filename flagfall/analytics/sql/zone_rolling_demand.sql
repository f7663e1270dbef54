SELECT pulocationid, pickup_date, trip_count,
       sum(trip_count) OVER (by_date RANGE INTERVAL 6 DAY PRECEDING) / 7 AS avg_trips_7d,
       sum(trip_count) OVER (by_date RANGE INTERVAL 27 DAY PRECEDING) / 28 AS avg_trips_28d,
       sum(revenue) OVER (PARTITION BY pulocationid, year_month ORDER BY pickup_date) AS month_to_date_revenue_usd
FROM (
    SELECT pulocationid, year_month, pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
           sum(total_amount) AS revenue
    FROM kept_trips
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
)
WINDOW by_date AS (PARTITION BY pulocationid ORDER BY pickup_date)
