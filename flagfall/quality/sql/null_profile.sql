SELECT source_column AS column_name, data_type, missing_count,
       100 * missing_count / nullif(row_count, 0) AS missing_pct, row_count AS total_rows
FROM layout_columns
WHERE layout = 'trips'
