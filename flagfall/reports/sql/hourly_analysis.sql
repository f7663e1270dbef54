SELECT sequence::INT AS pickup_hour, trips AS trip_count, revenue AS total_revenue_usd, fare AS avg_fare_usd,
       distance AS avg_distance_miles, duration AS avg_duration_minutes
FROM standard_reports
WHERE report = 'hourly'
