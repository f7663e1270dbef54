-- The kept trips of the newest edition of every file.
SELECT * REPLACE (coalesce(revision, 0) AS revision)
FROM checked_records
WHERE layout IN ('trips', 'trips_reissued')
QUALIFY is_kept AND coalesce(revision, 0) = max(coalesce(revision, 0)) OVER (PARTITION BY source_file)
