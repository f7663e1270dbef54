SELECT borough, grid.pickup_hour::INT AS pickup_hour,
       count(*) FILTER (pickup_day_of_week = 'Sunday') AS sunday,
       count(*) FILTER (pickup_day_of_week = 'Monday') AS monday,
       count(*) FILTER (pickup_day_of_week = 'Tuesday') AS tuesday,
       count(*) FILTER (pickup_day_of_week = 'Wednesday') AS wednesday,
       count(*) FILTER (pickup_day_of_week = 'Thursday') AS thursday,
       count(*) FILTER (pickup_day_of_week = 'Friday') AS friday,
       count(*) FILTER (pickup_day_of_week = 'Saturday') AS saturday
FROM (SELECT locationid AS pulocationid, borough, unnest(range(24)) AS pickup_hour FROM zones) grid
LEFT JOIN kept_trips USING (pulocationid, pickup_hour)
GROUP BY ALL
