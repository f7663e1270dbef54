SELECT trips AS total_trips, revenue AS total_revenue_usd, fare AS avg_fare_usd, distance AS avg_trip_distance_miles,
       duration AS avg_trip_duration_minutes, tip AS avg_tip_usd, tip_percentage AS avg_tip_percentage
FROM standard_reports
WHERE report = 'overall'
