SELECT pulocationid, dolocationid, count(*) AS estimated_trips, sum(count(*)) OVER ()::BIGINT AS total_trips
FROM kept_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
QUALIFY estimated_trips >= 0.002 * total_trips
