SELECT pickup_datetime::DATE AS pickup_date, pulocationid, count(*) AS trip_count,
       sum(total_amount) AS total_revenue_usd, avg(fare_amount) AS avg_fare_usd,
       avg(tip_amount) FILTER (isfinite(tip_amount)) AS avg_tip_usd
FROM current_trips
GROUP BY ALL
