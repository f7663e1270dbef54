SELECT source_file,
       date_diff('month', pickup_datetime,
                 TRY_CAST(regexp_extract(source_file, '\d{4}-(0[1-9]|1[0-2])') || '-01' AS DATE))::INT AS months_late,
       count(*) AS raw_rows, count(*) FILTER (is_kept) AS kept_rows
FROM checked_trips
GROUP BY ALL
