SELECT report, group_key, sort_order, trips AS trip_count, revenue AS total_revenue_usd, fare AS avg_fare_usd,
       IF(report <> 'payment', distance, NULL) AS avg_distance_miles,
       IF(report IN ('overall', 'hourly'), duration, NULL) AS avg_duration_minutes,
       IF(report IN ('overall', 'payment'), tip, NULL) AS avg_tip_usd,
       IF(report IN ('overall', 'payment'), tip_percentage, NULL) AS avg_tip_percentage
FROM standard_reports
WHERE report <> 'top_zones' OR sort_order <= 15
