SELECT grouping(year_month, borough, payment_type_name, pickup_hour)::INT AS rolled_up,
       year_month, borough, payment_type_name, pickup_hour,
       count(*) AS trip_count, sum(total_amount) AS total_revenue_usd, avg(fare_amount) AS avg_fare_usd,
       avg(tip_amount) FILTER (isfinite(tip_amount)) AS avg_tip_usd
FROM kept_trips LEFT JOIN zones ON locationid = pulocationid
GROUP BY CUBE (year_month, borough, payment_type_name, pickup_hour)
HAVING count(*) > 0
