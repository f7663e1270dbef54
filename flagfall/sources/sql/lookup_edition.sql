-- The zones in the valid lines of the raw lookup file.
WITH fields AS (
    SELECT line_no,
           regexp_extract(line_text, '^("\d{1,18}"|\d{1,18})' || repeat(',("(?:""|[^"])*"|[^,"]*)', 3) || '$',
                          ['id', 'borough', 'zone_name', 'service_zone']) AS field
    FROM zone_lookup_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_lookup_lines)
),
unquoted AS (
    SELECT line_no, [nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                     FOR f IN [field.id, field.borough, field.zone_name, field.service_zone]] AS texts
    FROM fields
    WHERE field.id <> ''
)
SELECT texts[1]::BIGINT AS locationid, texts[2] AS borough, texts[3] AS zone_name, texts[4] AS service_zone, line_no
FROM unquoted
QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
