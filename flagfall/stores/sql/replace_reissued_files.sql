SELECT source_file, year_month, revision, count(*) AS trip_count, sum(total_amount) AS total_revenue_usd
FROM current_trips
GROUP BY ALL
