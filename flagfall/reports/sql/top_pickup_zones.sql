SELECT locationid AS location_id, borough, zone_name, trips AS pickup_trip_count, revenue AS total_revenue_usd,
       fare AS avg_fare_usd, distance AS avg_distance_miles
FROM standard_reports JOIN zones ON locationid = sequence
WHERE report = 'top_zones' AND sort_order <= 20
