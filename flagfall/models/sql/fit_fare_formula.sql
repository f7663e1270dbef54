-- Partial regression: the price per minute is the slope of fare on that part of the minutes which miles leave open.
WITH metered AS (
    SELECT year_month, fare_amount AS fare, trip_distance AS miles, trip_duration_minutes AS minutes,
           minutes - miles * regr_slope(minutes, miles) OVER (PARTITION BY year_month) AS delay
    FROM kept_trips
    WHERE ratecodeid = 1 AND seconds <= 180 * 60
),
timed AS (SELECT *, regr_slope(fare, delay) OVER (PARTITION BY year_month) AS per_minute FROM metered),
fitted AS (
    SELECT *, regr_slope(fare - per_minute * minutes, miles) OVER (PARTITION BY year_month) AS per_mile,
           fare - per_minute * minutes - per_mile * miles AS rest
    FROM timed
)
SELECT year_month, count(*) AS trip_count, avg(rest) AS base_usd, any_value(per_mile) AS usd_per_mile,
       any_value(per_minute) AS usd_per_minute, stddev_pop(IF(isfinite(rest), rest, NULL)) AS rmse_usd
FROM fitted
GROUP BY year_month
HAVING trip_count >= 30 AND var_pop(miles) > 0 AND var_pop(IF(isfinite(delay), delay, NULL)) > 1e-10 * var_pop(minutes)
