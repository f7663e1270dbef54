SELECT chart, series, sort_order, coalesce(zone_name, group_key) AS label,
       CASE series WHEN 'trip_count' THEN trips WHEN 'total_revenue_usd' THEN revenue
                   ELSE revenue / 1000000 END AS amount
FROM standard_reports
JOIN (VALUES ('hourly', 'hourly_trip_distribution', 'trip_count'),
             ('hourly', 'hourly_trip_distribution', 'total_revenue_usd'),
             ('monthly', 'monthly_revenue_trend', 'revenue_millions'),
             ('payment', 'payment_type_distribution', 'trip_count'),
             ('passenger', 'passenger_count_analysis', 'trip_count'),
             ('top_zones', 'top_pickup_zones', 'trip_count')) AS charts(report, chart, series) USING (report)
LEFT JOIN zones ON report = 'top_zones' AND locationid = sequence
WHERE report <> 'top_zones' OR sort_order <= 10
