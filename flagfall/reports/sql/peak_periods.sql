WITH memberships AS (
    SELECT 'hour' AS dimension, pickup_hour AS sequence, pickup_hour::VARCHAR AS period_label, total_amount
    FROM kept_trips
    UNION ALL SELECT 'weekday', pickup_day_num, pickup_day_of_week, total_amount FROM kept_trips
    UNION ALL SELECT 'month', pickup_year * 100 + pickup_month, year_month, total_amount FROM kept_trips
),
periods AS (
    SELECT dimension, sequence, period_label, 'trips' AS measure, count(*)::DOUBLE AS amount
    FROM memberships GROUP BY ALL
    UNION ALL
    SELECT dimension, sequence, period_label, 'revenue', sum(total_amount)::VARCHAR::DECIMAL(18, 2)::DOUBLE
    FROM memberships GROUP BY ALL
)
SELECT dimension, measure, extreme, period_label, amount
FROM (SELECT *, unnest(['highest', 'lowest']) AS extreme FROM periods)
QUALIFY row_number() OVER (
    PARTITION BY dimension, measure, extreme ORDER BY IF(extreme = 'highest', -amount, amount), sequence
) = 1
