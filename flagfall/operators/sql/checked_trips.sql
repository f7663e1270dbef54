-- The checked records of the main table, in that table's own types.
SELECT * REPLACE (passenger_count::BIGINT AS passenger_count, ratecodeid::BIGINT AS ratecodeid)
FROM checked_records
WHERE layout = 'trips'
