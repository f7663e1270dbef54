SELECT sequence AS passenger_count, trips AS trip_count, revenue AS total_revenue_usd, fare AS avg_fare_usd,
       distance AS avg_distance_miles
FROM standard_reports
WHERE report = 'passenger'
