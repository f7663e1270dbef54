SELECT vendorid, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag,
       pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, source_file, trip_duration_minutes, pickup_hour, dropoff_hour,
       pickup_day_of_week, pickup_day_num, pickup_month, pickup_year, trip_duration_min, trip_speed_mph,
       tip_percentage, payment_type_name
FROM kept_trips
