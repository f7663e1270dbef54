-- The raw records of all three layouts in one schema.
SELECT vendorid, pickup_datetime, dropoff_datetime,
       IF(passenger_count = floor(passenger_count), TRY_CAST(passenger_count AS BIGINT), NULL) AS passenger_count,
       trip_distance,
       IF(ratecodeid = floor(ratecodeid), TRY_CAST(ratecodeid AS BIGINT), NULL) AS ratecodeid,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, source_file, congestion_surcharge, airport_fee,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, layout
FROM checked_records
WHERE layout <> 'trips_reissued'
