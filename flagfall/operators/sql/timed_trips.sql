-- The records of the main table in the columns of the clean table, followed by their verdicts.
SELECT vendorid, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag,
       pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, source_file, trip_duration_minutes,
       {'duration': duration_ok, 'passengers': passengers_ok, 'distance': distance_ok, 'amounts': amounts_ok} AS passes
FROM checked_trips
