SELECT vendorid, pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime, passenger_count,
       trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, source_file,
       concat_ws(',', IF(duration_ok, NULL, 'duration'), IF(passengers_ok, NULL, 'passengers'),
                 IF(distance_ok, NULL, 'distance'), IF(amounts_ok, NULL, 'amounts'), IF(is_clean, 'speed', NULL))
           AS failed_rules
FROM checked_trips
WHERE NOT is_kept
