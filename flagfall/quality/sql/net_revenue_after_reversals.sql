-- Trips and reversals with one key are numbered, and those with the same number cancel each other.
WITH numbered AS (
    SELECT is_kept, year_month, total_amount,
           (vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, abs(total_amount)) AS trip,
           row_number() OVER (PARTITION BY is_kept, trip) AS number
    FROM checked_trips
    WHERE is_kept OR total_amount < 0
)
SELECT t.year_month, count(*) AS trip_count, count(r.number) AS reversed_trips,
       sum(t.total_amount) AS gross_revenue_usd, sum(IF(r.number IS NULL, t.total_amount, 0)) AS net_revenue_usd
FROM (FROM numbered WHERE is_kept) t
LEFT JOIN (FROM numbered WHERE NOT is_kept) r ON r.trip IS NOT DISTINCT FROM t.trip AND r.number = t.number
GROUP BY ALL
