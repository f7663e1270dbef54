WITH marked AS (
    SELECT *, pickup_datetime > INTERVAL 900 SECOND
                  + lag(pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime) AS starts_spell
    FROM kept_trips
    WHERE pulocationid IS NOT NULL
)
SELECT pulocationid, min(pickup_datetime) AS spell_start, max(pickup_datetime) AS spell_end, count(*) AS trip_count,
       sum(total_amount) AS total_revenue_usd
FROM (
    SELECT *, count(*) FILTER (starts_spell) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime) AS spell
    FROM marked
)
GROUP BY pulocationid, spell
