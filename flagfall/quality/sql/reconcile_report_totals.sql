WITH memberships AS (
    SELECT unnest(['hourly', 'daily', 'monthly', 'payment', 'passenger', 'borough']) AS report,
           unnest([pickup_hour::VARCHAR, pickup_day_of_week, year_month, payment_type_name,
                   passenger_count::VARCHAR, borough]) AS group_key,
           total_amount::VARCHAR::DECIMAL(18, 2) AS amount
    FROM (FROM kept_trips UNION ALL BY NAME SELECT NULL AS total_amount)
    LEFT JOIN zones ON locationid = pulocationid
)
SELECT report, count(DISTINCT group_key) AS group_count, count(group_key) AS trip_count,
       coalesce(sum(amount) FILTER (group_key IS NOT NULL), 0)::DECIMAL(18, 2) AS revenue_usd,
       count(amount) - trip_count AS missing_trips,
       (coalesce(sum(amount), 0) - revenue_usd)::DECIMAL(18, 2) AS missing_revenue_usd
FROM memberships
GROUP BY report
