SELECT group_key AS payment_type_name, trips AS trip_count, revenue AS total_revenue_usd, fare AS avg_fare_usd,
       tip AS avg_tip_usd, tip_percentage AS avg_tip_percentage
FROM standard_reports
WHERE report = 'payment'
