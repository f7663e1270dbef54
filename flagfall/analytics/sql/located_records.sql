-- The times and places of the older records, with the zones of their coordinates.
-- Counts the edges that a ray to the north crosses, for every polygon.
WITH rings AS (
    SELECT locationid, polygon_no, [p FOR p IN outline IF isfinite(p.lon) AND isfinite(p.lat)] AS ring FROM zone_shapes
),
edges AS (
    SELECT locationid, polygon_no, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
    FROM (SELECT locationid, polygon_no, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
),
points AS (
    SELECT pickup_longitude AS x, pickup_latitude AS y FROM trips_legacy
    UNION SELECT dropoff_longitude, dropoff_latitude FROM trips_legacy
),
located AS (
    SELECT x, y, min(locationid) AS locationid
    FROM (
        SELECT x, y, locationid
        FROM points JOIN edges ON x >= least(x1, x2) AND x < greatest(x1, x2)
        WHERE y < y1 + (x - x1) / (x2 - x1) * (y2 - y1)
        GROUP BY x, y, locationid, polygon_no
        HAVING count(*) % 2 = 1
    )
    GROUP BY ALL
)
SELECT pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       pickup.locationid AS pulocationid, dropoff.locationid AS dolocationid
FROM trips_legacy
LEFT JOIN located pickup ON pickup.x = pickup_longitude AND pickup.y = pickup_latitude
LEFT JOIN located dropoff ON dropoff.x = dropoff_longitude AND dropoff.y = dropoff_latitude
