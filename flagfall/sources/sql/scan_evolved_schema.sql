SELECT vendorid, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag,
       pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, source_file, congestion_surcharge, airport_fee,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM checked_records
WHERE layout <> 'trips_reissued'
