SELECT *, count(*) OVER same_key AS copies
FROM trips
WINDOW same_key AS (PARTITION BY tpep_pickup_datetime, passenger_count, trip_distance, fare_amount)
QUALIFY row_number() OVER (
    same_key ORDER BY source_file DESC, total_amount DESC, vendorid DESC, tpep_dropoff_datetime DESC, ratecodeid DESC,
                      store_and_fwd_flag DESC, pulocationid DESC, dolocationid DESC, payment_type DESC, extra DESC,
                      mta_tax DESC, tip_amount DESC, tolls_amount DESC, improvement_surcharge DESC
) = 1
