SELECT vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, total_amount FROM kept_trips
INTERSECT
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, -total_amount FROM trips
