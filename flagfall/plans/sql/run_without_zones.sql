SELECT report, group_key, count(total_amount) AS trip_count,
       sum(total_amount)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS total_revenue_usd,
       avg(fare_amount)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS avg_fare_usd
FROM (
    SELECT unnest(['overall', 'hourly', 'daily', 'monthly', 'payment', 'passenger']) AS report,
           unnest(['all', pickup_hour::VARCHAR, pickup_day_of_week, year_month, payment_type_name,
                   passenger_count::BIGINT::VARCHAR]) AS group_key,
           total_amount, fare_amount
    FROM checked_records
    WHERE layout = 'trips_legacy' AND is_kept
    UNION ALL SELECT 'overall', 'all', NULL, NULL
)
GROUP BY ALL
