WITH months AS (
    SELECT year_month, date_trunc('month', pickup_datetime) AS starts, count(*) AS trips, sum(total_amount) AS revenue
    FROM checked_records
    WHERE is_kept AND layout <> 'trips_reissued'
    GROUP BY ALL
)
SELECT m.year_month, m.trips AS trip_count, m.revenue AS total_revenue_usd,
       m.trips / last_month.trips AS trips_vs_last_month,
       m.trips / last_year.trips AS trips_vs_last_year,
       m.revenue / last_year.revenue AS revenue_vs_last_year,
       sum(m.revenue) OVER (PARTITION BY year(m.starts) ORDER BY m.starts) AS year_to_date_revenue_usd
FROM months m
LEFT JOIN months last_month ON last_month.starts = m.starts - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.starts = m.starts - INTERVAL 1 YEAR
