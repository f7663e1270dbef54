SELECT *, dropoffs - pickups AS net_arrivals,
       sum(dropoffs - pickups) OVER (PARTITION BY locationid ORDER BY hour_of_day)::BIGINT AS running_net
FROM (
    SELECT locationid, hour_of_day::INT AS hour_of_day,
           (SELECT count(*) FROM kept_trips WHERE pulocationid = locationid AND pickup_hour = hour_of_day) AS pickups,
           (SELECT count(*) FROM kept_trips WHERE dolocationid = locationid AND dropoff_hour = hour_of_day) AS dropoffs
    FROM (SELECT locationid, unnest(range(24)) AS hour_of_day FROM zones)
)
