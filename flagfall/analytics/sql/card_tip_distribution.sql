SELECT borough, list_max([band FOR band IN range(0, 55, 5) IF band <= tip_percentage])::INT AS band_from,
       count(*) AS trip_count, count(*) FILTER (tip_amount = 0) AS untipped_trips, avg(tip_amount) AS avg_tip_usd,
       count(*) / sum(count(*)) OVER (PARTITION BY borough) AS borough_share
FROM kept_trips JOIN zones ON locationid = pulocationid
WHERE payment_type = 1 AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY 1, 2
