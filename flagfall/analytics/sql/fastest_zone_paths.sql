-- A path is [seconds, legs], so the least one is the quickest and then the shortest.
WITH RECURSIVE links AS (
    SELECT pulocationid AS src, dolocationid AS dst, list_sort(list(seconds))[(count(*) + 1) // 2] AS cost
    FROM kept_trips
    WHERE src <> dst AND src IN (SELECT locationid FROM zones) AND dst IN (SELECT locationid FROM zones)
    GROUP BY ALL
    HAVING count(*) >= 3
),
best(airport_id, locationid, path) USING KEY (airport_id, locationid) AS (
    SELECT locationid, locationid, [0, 0]::BIGINT[] FROM zones WHERE service_zone = 'Airport'
    UNION ALL
    SELECT best.airport_id, dst, min([best.path[1] + cost, best.path[2] + 1]) AS longer
    FROM best
    JOIN links ON src = best.locationid
    LEFT JOIN recurring.best known ON known.airport_id = best.airport_id AND known.locationid = dst
    GROUP BY best.airport_id, dst, known.path
    HAVING known.path IS NULL OR longer < known.path
)
SELECT airport_id, locationid, path[1] AS travel_seconds, path[2]::INT AS legs FROM best
