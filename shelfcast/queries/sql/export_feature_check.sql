WITH needed AS (
    SELECT list(DISTINCT feature) AS wanted
    FROM (
        SELECT lower(trim(unnest(numeric_features || categorical_features || ['daydate']), ' '))
            AS feature
        FROM newest_run
    )
    WHERE feature <> 'is_holiday' AND NOT regexp_matches(feature, '^boh_(mean|std)_')
),
files AS (
    SELECT file_name, coalesce([lower(f) FOR f IN fields], []) AS found,
        (SELECT wanted FROM needed) AS wanted
    FROM (SELECT DISTINCT file_name FROM export_lines)
    LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) USING (file_name)
)
SELECT file_name,
    list_sort([c FOR c IN wanted IF NOT list_contains(found, c)]) AS missing_columns,
    list_sort(list_distinct([c FOR c IN found IF NOT list_contains(wanted, c)])) AS extra_columns,
    list_has_all(found, wanted) AS scorable,
    (SELECT count(*) FROM records r WHERE r.file_name = files.file_name) AS data_lines
FROM files
