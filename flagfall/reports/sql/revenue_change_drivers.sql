WITH dated AS (
    SELECT *, pickup_year * 12 + pickup_month AS month FROM kept_trips
), prices AS (
    SELECT month + 12 AS month, pulocationid, dolocationid, avg(total_amount) AS base_price FROM dated GROUP BY ALL
), bases AS (
    SELECT month + 12 AS month, count(*) AS base_trips, sum(total_amount) AS base_revenue_usd FROM dated GROUP BY ALL
)
SELECT year_month, count(*) AS trip_count, base_trips, sum(total_amount) AS total_revenue_usd, base_revenue_usd,
       sum(coalesce(base_price, total_amount)) AS revenue_at_base_prices_usd,
       trip_count / base_trips AS volume_factor,
       total_revenue_usd / revenue_at_base_prices_usd AS price_factor,
       revenue_at_base_prices_usd / (volume_factor * base_revenue_usd) AS mix_factor
FROM dated t
JOIN bases USING (month)
LEFT JOIN prices p ON p.month = t.month AND p.pulocationid IS NOT DISTINCT FROM t.pulocationid
                                        AND p.dolocationid IS NOT DISTINCT FROM t.dolocationid
GROUP BY year_month, base_trips, base_revenue_usd
