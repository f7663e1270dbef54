SELECT file_name, header, count(trips) AS data_rows, coalesce(sum(trips), 0)::BIGINT AS trip_count,
       coalesce(sum(revenue), 0) AS total_revenue_usd
FROM (VALUES
    ('overall', 'overall_metrics.csv', 'total_trips,total_revenue_usd,avg_fare_usd,avg_trip_distance_miles,'
                                       || 'avg_trip_duration_minutes,avg_tip_usd,avg_tip_percentage'),
    ('hourly', 'hourly_analysis.csv',
     'pickup_hour,trip_count,total_revenue_usd,avg_fare_usd,avg_distance_miles,avg_duration_minutes'),
    ('daily', 'daily_analysis.csv',
     'pickup_day_num,pickup_day_of_week,trip_count,total_revenue_usd,avg_fare_usd,avg_distance_miles'),
    ('monthly', 'monthly_analysis.csv',
     'pickup_year,pickup_month,year_month,trip_count,total_revenue_usd,avg_fare_usd,avg_distance_miles'),
    ('payment', 'payment_analysis.csv',
     'payment_type_name,trip_count,total_revenue_usd,avg_fare_usd,avg_tip_usd,avg_tip_percentage'),
    ('passenger', 'passenger_analysis.csv',
     'passenger_count,trip_count,total_revenue_usd,avg_fare_usd,avg_distance_miles'),
    ('top_zones', 'top_pickup_zones.csv',
     'location_id,borough,zone_name,pickup_trip_count,total_revenue_usd,avg_fare_usd,avg_distance_miles'),
    ('borough', 'borough_analysis.csv', 'borough,total_trips,total_revenue_usd,avg_fare_usd,avg_distance_miles')
) AS files(report, file_name, header)
LEFT JOIN (FROM standard_reports WHERE report <> 'top_zones' OR sort_order <= 20) USING (report)
GROUP BY ALL
