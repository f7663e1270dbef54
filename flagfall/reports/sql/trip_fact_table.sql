SELECT pickup_datetime, dropoff_datetime,
       pulocationid, pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone,
       dolocationid, dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone,
       passenger_count, trip_distance, trip_duration_min, payment_type_name, fare_amount, tip_amount, total_amount
FROM kept_trips
LEFT JOIN zones pickup ON pickup.locationid = pulocationid
LEFT JOIN zones dropoff ON dropoff.locationid = dolocationid
