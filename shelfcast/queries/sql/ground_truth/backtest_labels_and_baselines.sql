WITH known AS (
    SELECT *, bool_and(is_zero) OVER (PARTITION BY cutoff, storeid, itemsku) AS zero_so_far
    FROM (
        SELECT *, unnest([DATE '2024-11-15', DATE '2024-11-20', DATE '2024-11-25']) AS cutoff
        FROM labelled
    )
    WHERE daydate <= cutoff
),
baselines AS (
    SELECT cutoff, avg(days_to_oos) FILTER (oos_date <= cutoff AND NOT zero_so_far) AS mean_label
    FROM known
    GROUP BY cutoff
)
SELECT cutoff, row_id, days_to_oos, mean_label
FROM labelled JOIN baselines ON daydate - cutoff BETWEEN 1 AND 5
WHERE days_to_oos IS NOT NULL
