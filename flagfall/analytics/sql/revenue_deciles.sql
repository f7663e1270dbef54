SELECT decile::INT AS decile, count(*) AS trip_count, min(total_amount) AS min_total_usd,
       max(total_amount) AS max_total_usd, sum(total_amount) AS total_revenue_usd,
       sum(total_revenue_usd) OVER (ORDER BY decile) / sum(total_revenue_usd) OVER () AS cumulative_share
FROM (
    SELECT total_amount, 1 + 10 * (row_number() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS decile
    FROM kept_trips
) numbered
GROUP BY numbered.decile
