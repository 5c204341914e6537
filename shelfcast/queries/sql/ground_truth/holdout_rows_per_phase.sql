SELECT CASE WHEN is_zero THEN 'empty'
        WHEN days_to_oos IS NULL THEN 'restocked' ELSE 'before_first' END AS phase,
    count(*) AS holdout_rows
FROM (
    SELECT *, max(daydate) FILTER (is_zero) OVER (PARTITION BY storeid, itemsku) AS last_zero
    FROM labelled
)
WHERE held_out AND NOT always_zero AND daydate <= last_zero
GROUP BY ALL
