WITH dated AS (
    SELECT *, nullif(regexp_extract(source_file, '\d{4}-(0[1-9]|1[0-2])'), '') AS own_month FROM checked_trips
), main_vendors AS (
    SELECT vendorid FROM trips WHERE vendorid IS NOT NULL
    GROUP BY ALL HAVING 10 * count(*) >= (SELECT count(*) FROM trips)
), in_cents AS (
    SELECT source_file FROM trips
    GROUP BY source_file, vendorid HAVING count(*) >= 10 AND 2 * count(*) FILTER (total_amount >= 250) > count(*)
), unpaired AS (
    SELECT * FROM trips GROUP BY ALL HAVING count(*) % 2 = 1
), files AS (
    SELECT source_file, own_month, (own_month || '-01')::DATE AS first_day, count(*) AS raw_rows,
           100 * count(*) FILTER (is_kept) / count(*) AS kept_pct,
           100 * count(*) FILTER (is_kept AND year_month = own_month) / nullif(count(*) FILTER (is_kept), 0)
               AS in_month_pct,
           count(DISTINCT pickup_datetime::DATE) FILTER (is_kept AND year_month = own_month) AS days_covered,
           count(DISTINCT main_vendors.vendorid) AS vendors
    FROM dated LEFT JOIN main_vendors ON dated.vendorid = main_vendors.vendorid
    GROUP BY ALL
)
SELECT source_file, own_month AS year_month, raw_rows, kept_pct, in_month_pct, days_covered,
       concat_ws(',',
                 IF(own_month IS NULL, 'undated', NULL),
                 IF(raw_rows / median(raw_rows) OVER () NOT BETWEEN 0.5 AND 2, 'volume', NULL),
                 IF(kept_pct < median(kept_pct) OVER () - 5, 'rejects', NULL),
                 IF(own_month IS NOT NULL AND in_month_pct < 95, 'misdated', NULL),
                 IF(days_covered < day(last_day(first_day)), 'missing_days', NULL),
                 IF(source_file IN (SELECT source_file FROM unpaired), NULL, 'doubled'),
                 IF(vendors < (SELECT count(*) FROM main_vendors), 'vendor_missing', NULL),
                 IF(source_file IN (FROM in_cents), 'vendor_in_cents', NULL)) AS alerts
FROM files
UNION ALL
SELECT NULL, strftime(first_day, '%Y-%m'), 0, NULL, NULL, 0, 'missing_month'
FROM (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day FROM files
    EXCEPT SELECT first_day FROM files
)
