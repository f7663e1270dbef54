WITH rides AS MATERIALIZED (
    SELECT *, row_number() OVER () AS ride
    FROM (
        SELECT DISTINCT vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, passenger_count
        FROM kept_trips
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    )
),
pairs AS (
    SELECT a.ride, b.ride AS partner
    FROM rides a JOIN rides b USING (pulocationid, dolocationid)
    WHERE a.ride <> b.ride AND a.passenger_count + b.passenger_count <= 9
      AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 300000000
)
SELECT pulocationid, count(DISTINCT ride) AS ride_count, count(*) FILTER (ride < partner) AS pair_count,
       count(DISTINCT ride) FILTER (partner IS NOT NULL) AS poolable_rides,
       poolable_rides / ride_count AS poolable_share
FROM rides LEFT JOIN pairs USING (ride)
GROUP BY pulocationid
