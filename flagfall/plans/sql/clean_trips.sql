SELECT * EXCLUDE passes
FROM timed_trips
WHERE passes.duration AND passes.passengers AND passes.distance AND passes.amounts
