SELECT source_file, count(*) AS raw_rows,
       count(*) FILTER (NOT duration_ok) AS bad_duration,
       count(*) FILTER (NOT passengers_ok) AS bad_passengers,
       count(*) FILTER (NOT distance_ok) AS bad_distance,
       count(*) FILTER (NOT amounts_ok) AS bad_amounts,
       count(*) FILTER (is_clean) AS clean_rows,
       count(*) FILTER (is_clean AND NOT is_kept) AS too_fast,
       count(*) FILTER (is_kept) AS kept_rows,
       100 * kept_rows / raw_rows AS kept_pct
FROM checked_trips
GROUP BY source_file
