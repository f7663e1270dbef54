WITH days AS (SELECT pulocationid, pickup_datetime::DATE AS pickup_date, count(*) AS trips FROM kept_trips GROUP BY ALL)
SELECT today.pulocationid, today.pickup_date, today.trips AS trip_count,
       sum(earlier.trips) / 4 AS usual_trips, trip_count / usual_trips AS spike_ratio
FROM (SELECT *, pickup_date - unnest([7, 14, 21, 28]) AS compared FROM days) today
JOIN days earlier ON earlier.pulocationid = today.pulocationid AND earlier.pickup_date = compared
GROUP BY 1, 2, 3
HAVING trip_count >= 5 AND trip_count >= 3 * usual_trips
