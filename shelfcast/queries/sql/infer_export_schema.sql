WITH cells AS (
    SELECT unnest(columns_named) AS column_name, unnest(fields) AS cell
    FROM records
    WHERE len(fields) = len(columns_named)
),
judged AS (
    SELECT column_name,
        cell IN ('', 'NA', 'NaN', 'null') AS absent,
        regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
        regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_whole
    FROM cells
),
named AS (
    SELECT column_name, count(DISTINCT file_name) AS files
    FROM (SELECT file_name, unnest(columns_named) AS column_name FROM headers)
    GROUP BY ALL
)
SELECT column_name, files,
    count(*) FILTER (NOT absent) AS present,
    count(*) FILTER (absent) AS missing,
    count(*) FILTER (NOT absent AND NOT is_number) AS non_numeric,
    CASE WHEN non_numeric > 0 THEN 'string'
        WHEN bool_and(is_whole) FILTER (NOT absent) THEN 'bigint'
        ELSE 'double' END AS inferred_type,
    CASE WHEN column_name = 'itemsku' THEN 'categorical'
        WHEN column_name IN ('daydate', 'oos_date', 'days_to_oos')
            OR starts_with(column_name, 'itemsku') OR non_numeric > 0 THEN 'excluded'
        ELSE 'numeric' END AS feature_role
FROM named LEFT JOIN judged USING (column_name)
GROUP BY column_name, files
