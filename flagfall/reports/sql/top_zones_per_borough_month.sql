SELECT year_month, borough,
       row_number() OVER (PARTITION BY year_month, borough ORDER BY count(*) DESC, locationid)::INT AS zone_rank,
       locationid AS location_id, zone_name, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year_month, borough) AS borough_share
FROM kept_trips JOIN zones ON locationid = pulocationid
GROUP BY year_month, borough, locationid, zone_name
QUALIFY zone_rank <= 3
