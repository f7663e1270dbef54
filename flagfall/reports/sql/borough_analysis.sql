SELECT group_key AS borough, trips AS total_trips, revenue AS total_revenue_usd, fare AS avg_fare_usd,
       distance AS avg_distance_miles
FROM standard_reports
WHERE report = 'borough'
