SELECT vendorid, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours
FROM (
    SELECT vendorid, pickup_datetime AS gap_end,
           lag(pickup_datetime) OVER (PARTITION BY vendorid ORDER BY pickup_datetime) AS gap_start
    FROM kept_trips
    WHERE vendorid IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 6 HOUR
