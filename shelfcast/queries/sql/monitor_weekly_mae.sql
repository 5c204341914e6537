WITH weekly AS (
    SELECT run_id, date_trunc('week', daydate)::DATE AS week_start,
        count(*) AS forecasts, avg(miss) AS mae
    FROM evaluable
    GROUP BY ALL
)
SELECT w.*, earlier.mae AS previous_mae
FROM weekly w
LEFT JOIN weekly earlier ON earlier.run_id = w.run_id AND earlier.week_start = w.week_start - 7
