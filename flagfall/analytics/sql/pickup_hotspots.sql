WITH RECURSIVE points AS (
    SELECT pickup_longitude AS lon, pickup_latitude AS lat
    FROM trips_legacy
    WHERE isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90 AND lon <> 0 AND lat <> 0
),
dense AS (
    SELECT floor(lon * 500)::INT AS x, floor(lat * 500)::INT AS y, count(*) AS n, sum(lon) AS lons, sum(lat) AS lats
    FROM points
    GROUP BY ALL
    HAVING n >= 3 AND n * 2000 >= (SELECT count(*) FROM points)
),
reached AS (
    SELECT x, y, [x, y] AS origin FROM dense
    UNION
    SELECT d.x, d.y, origin FROM reached r JOIN dense d ON d.x BETWEEN r.x - 1 AND r.x + 1 AND abs(d.y - r.y) <= 1
)
SELECT origin[1] AS cell_x, origin[2] AS cell_y, count(*) AS cell_count, sum(n)::BIGINT AS pickups,
       sum(lons) / sum(n) AS mean_longitude, sum(lats) / sum(n) AS mean_latitude
FROM dense JOIN (SELECT x, y, min(origin) AS origin FROM reached GROUP BY ALL) USING (x, y)
GROUP BY ALL
