SELECT borough, count(*) AS trip_count,
       100 * count(*) / (SELECT count(*) FROM kept_trips) AS trip_share_pct,
       100 * sum(total_amount) / (SELECT sum(total_amount) FROM kept_trips) AS revenue_share_pct
FROM kept_trips LEFT JOIN zones ON locationid = pulocationid
GROUP BY borough
