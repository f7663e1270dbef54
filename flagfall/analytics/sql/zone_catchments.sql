WITH RECURSIVE links AS (
    SELECT pulocationid AS src, dolocationid AS dst
    FROM kept_trips
    WHERE src <> dst AND src IN (SELECT locationid FROM zones) AND dst IN (SELECT locationid FROM zones)
    GROUP BY src, dst
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst) = 1
),
reached AS (
    SELECT locationid, locationid AS origin FROM zones
    UNION
    SELECT dst, origin FROM reached JOIN (FROM links UNION SELECT dst, src FROM links) ON src = locationid
)
SELECT locationid, dst AS main_destination, catchment_id, count(*) OVER (PARTITION BY catchment_id) AS catchment_zones
FROM (SELECT locationid, min(origin) AS catchment_id FROM reached GROUP BY ALL)
LEFT JOIN links ON src = locationid
