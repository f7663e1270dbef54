SELECT sequence::INT AS pickup_hour, trips AS trip_count, revenue AS total_revenue_usd, fare AS avg_fare_usd
FROM standard_reports
WHERE report = 'hourly'
