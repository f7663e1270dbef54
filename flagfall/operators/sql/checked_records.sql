-- Every raw record of every trip table, with its features and its verdict under each rule.
-- Rounding goes through text, so that it applies to the decimal form of a double.
WITH raw AS (
    SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM (
        SELECT *, 'trips' AS layout FROM trips
        UNION ALL BY NAME SELECT *, 'trips_recent' AS layout FROM trips_recent
        UNION ALL BY NAME SELECT *, 'trips_reissued' AS layout FROM trips_reissued
    )
    UNION ALL BY NAME SELECT *, 'trips_legacy' AS layout FROM trips_legacy
)
SELECT *,
       (epoch_us(date_trunc('second', dropoff_datetime)) - epoch_us(date_trunc('second', pickup_datetime)))
           // 1000000 AS seconds,
       seconds / 60 AS trip_duration_minutes,
       hour(pickup_datetime)::INT AS pickup_hour,
       hour(dropoff_datetime)::INT AS dropoff_hour,
       dayname(pickup_datetime) AS pickup_day_of_week,
       (dayofweek(pickup_datetime) + 1)::INT AS pickup_day_num,
       month(pickup_datetime)::INT AS pickup_month,
       year(pickup_datetime)::INT AS pickup_year,
       strftime(pickup_datetime, '%Y-%m') AS year_month,
       trip_duration_minutes::VARCHAR::DECIMAL(18, 2)::DOUBLE AS trip_duration_min,
       trip_distance / (trip_duration_min / 60) AS exact_speed,
       coalesce(TRY_CAST(exact_speed::VARCHAR AS DECIMAL(18, 2))::DOUBLE, exact_speed) AS trip_speed_mph,
       tip_amount / fare_amount * 100 AS exact_tip,
       coalesce(TRY_CAST(exact_tip::VARCHAR AS DECIMAL(18, 2))::DOUBLE, exact_tip) AS tip_percentage,
       IF(payment_type BETWEEN 1 AND 6,
          ['Credit Card', 'Cash', 'No Charge', 'Dispute', 'Unknown', 'Voided Trip'][payment_type],
          'Other') AS payment_type_name,
       coalesce(seconds BETWEEN 60 AND 86400, false) AS duration_ok,
       coalesce(passenger_count BETWEEN 1 AND 9, false) AS passengers_ok,
       coalesce(trip_distance > 0 AND trip_distance <= 500, false) AS distance_ok,
       coalesce(fare_amount BETWEEN 2.5 AND 1000 AND total_amount BETWEEN 2.5 AND 1500, false) AS amounts_ok,
       duration_ok AND passengers_ok AND distance_ok AND amounts_ok AS is_clean,
       is_clean AND trip_speed_mph <= 100 AS is_kept
FROM raw
