WITH recent AS (
    SELECT *, daydate > window_end - 5 AS later,
        min(daydate) FILTER (boh = 0) OVER pair - daydate AS days,
        bool_and(boh IS NOT DISTINCT FROM 0) OVER pair AS always_zero
    FROM (SELECT *, max(daydate) OVER () AS window_end FROM merged)
    WHERE daydate > window_end - 30
    WINDOW pair AS (PARTITION BY storeid, itemsku)
),
usable AS (
    SELECT *, avg(days) FILTER (NOT later) OVER () AS mean_label
    FROM recent
    WHERE days >= 0 AND (later OR NOT always_zero)
)
SELECT (SELECT max(run_id) + 1 FROM model_runs) AS run_id, window_end, window_end - 5 AS cutoff,
    count(*) FILTER (NOT later) AS training_rows,
    count(*) FILTER (later) AS holdout_rows,
    avg(abs(days - mean_label)) FILTER (later) AS baseline_mae
FROM usable
GROUP BY window_end
