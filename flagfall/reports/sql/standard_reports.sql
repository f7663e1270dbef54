-- Every group of the eight standard reports with all measures, rounded, and its place in its report.
WITH memberships AS (
    SELECT unnest([
               {'report': 'overall', 'group_key': 'all', 'sequence': 0},
               {'report': 'hourly', 'group_key': pickup_hour::VARCHAR, 'sequence': pickup_hour},
               {'report': 'daily', 'group_key': pickup_day_of_week, 'sequence': pickup_day_num},
               {'report': 'monthly', 'group_key': year_month, 'sequence': pickup_year * 100 + pickup_month},
               {'report': 'payment', 'group_key': payment_type_name, 'sequence': 0},
               {'report': 'passenger', 'group_key': passenger_count::VARCHAR, 'sequence': passenger_count},
               {'report': 'top_zones', 'group_key': locationid::VARCHAR, 'sequence': locationid},
               {'report': 'borough', 'group_key': borough, 'sequence': 0}
           ], recursive := true),
           total_amount, fare_amount, trip_distance, trip_duration_min, tip_amount, tip_percentage
    FROM kept_trips LEFT JOIN zones ON locationid = pulocationid
    UNION ALL BY NAME
    SELECT 'overall' AS report, 'all' AS group_key, 0 AS sequence
),
figures AS (
    SELECT report, group_key, sequence, count(total_amount) AS trips,
           sum(total_amount) AS revenue, avg(fare_amount) AS fare, avg(trip_distance) AS distance,
           avg(trip_duration_min) AS duration, avg(tip_amount) AS tip, avg(tip_percentage) AS tip_percentage
    FROM memberships
    WHERE group_key IS NOT NULL
    GROUP BY ALL
)
SELECT report, group_key, sequence, trips,
       coalesce(TRY_CAST(COLUMNS('revenue|fare|distance|duration|^tip')::VARCHAR AS DECIMAL(18, 2))::DOUBLE,
                COLUMNS('revenue|fare|distance|duration|^tip')),
       row_number() OVER (
           PARTITION BY report
           ORDER BY IF(report IN ('payment', 'top_zones', 'borough'), -trips, 0), sequence, group_key
       )::INT AS sort_order
FROM figures
