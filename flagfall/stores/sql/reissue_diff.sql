WITH editions AS (
    SELECT source_file, revision, lag(revision) OVER (PARTITION BY source_file ORDER BY revision) AS earlier
    FROM (SELECT DISTINCT source_file, revision FROM trips_reissued)
),
before AS (
    SELECT records.* REPLACE (editions.revision AS revision)
    FROM (FROM trips_reissued UNION ALL BY NAME FROM trips) records
    JOIN editions ON editions.source_file = records.source_file AND earlier IS NOT DISTINCT FROM records.revision
),
fates AS (
    SELECT 'unchanged' AS fate, * FROM (FROM before INTERSECT ALL FROM trips_reissued)
    UNION ALL SELECT 'removed', * FROM (FROM before EXCEPT ALL FROM trips_reissued)
    UNION ALL SELECT 'added', * FROM (FROM trips_reissued EXCEPT ALL FROM before)
)
SELECT source_file, revision,
       count(*) FILTER (fate <> 'added') AS rows_before, count(*) FILTER (fate <> 'removed') AS rows_after,
       count(*) FILTER (fate = 'unchanged') AS unchanged_rows,
       count(*) FILTER (fate = 'removed') AS removed_rows, count(*) FILTER (fate = 'added') AS added_rows
FROM fates
GROUP BY ALL
