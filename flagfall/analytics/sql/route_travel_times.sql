SELECT pulocationid, dolocationid, is_weekend, len(sorted) AS trip_count,
       sorted[(50 * trip_count + 99) // 100] AS p50_seconds,
       sorted[(90 * trip_count + 99) // 100] AS p90_seconds,
       sorted[(95 * trip_count + 99) // 100] AS p95_seconds
FROM (
    SELECT pulocationid, dolocationid, isodow(pickup_datetime) > 5 AS is_weekend, list_sort(list(seconds)) AS sorted
    FROM kept_trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
