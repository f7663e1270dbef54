SELECT sequence::INT AS pickup_day_num, group_key AS pickup_day_of_week, trips AS trip_count,
       revenue AS total_revenue_usd, fare AS avg_fare_usd, distance AS avg_distance_miles
FROM standard_reports
WHERE report = 'daily'
