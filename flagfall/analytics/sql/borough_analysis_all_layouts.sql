SELECT borough, count(*) AS total_trips,
       sum(total_amount)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS total_revenue_usd,
       avg(fare_amount)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS avg_fare_usd,
       avg(trip_distance)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS avg_distance_miles
FROM checked_records
LEFT JOIN (SELECT DISTINCT pickup_longitude, pickup_latitude, pulocationid AS located_in FROM located_records)
    USING (pickup_longitude, pickup_latitude)
JOIN zones ON locationid = coalesce(pulocationid, located_in)
WHERE is_kept AND layout <> 'trips_reissued'
GROUP BY borough
