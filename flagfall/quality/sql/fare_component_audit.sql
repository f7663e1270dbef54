SELECT vendorid, year_month, count(*) AS trip_count,
       count(*) FILTER (gap > 0) AS over_trips, count(*) FILTER (gap < 0) AS under_trips,
       (100 * sum(gap))::BIGINT AS net_gap_cents, (100 * sum(abs(gap)))::BIGINT AS abs_gap_cents
FROM (
    SELECT vendorid, year_month,
           list_sum([TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) FOR amount IN
                     [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
                      -improvement_surcharge]])
               AS gap
    FROM kept_trips
)
GROUP BY ALL
