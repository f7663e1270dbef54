SELECT locationid,
       IF(line_no IS NULL, stored.borough, edition.borough) AS borough,
       IF(line_no IS NULL, stored.zone_name, edition.zone_name) AS zone_name,
       IF(line_no IS NULL, stored.service_zone, edition.service_zone) AS service_zone,
       CASE WHEN stored.locationid IS NULL THEN 'inserted'
            WHEN line_no IS NULL THEN 'retained'
            WHEN stored.borough = edition.borough AND stored.zone_name = edition.zone_name
                 AND stored.service_zone = edition.service_zone THEN 'unchanged'
            ELSE 'updated' END AS change,
       coalesce(pickups, 0) AS raw_pickups
FROM zones stored
FULL JOIN lookup_edition edition USING (locationid)
LEFT JOIN (SELECT pulocationid AS locationid, count(*) AS pickups FROM trips GROUP BY ALL) USING (locationid)
