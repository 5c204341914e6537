WITH lives AS (
    SELECT first(dept ORDER BY daydate, row_id) AS department,
        (coalesce(oos_date, max(daydate)) - min(daydate))::INTEGER AS duration,
        oos_date IS NOT NULL AS ran_out
    FROM labelled
    WHERE NOT always_zero
    GROUP BY storeid, itemsku, oos_date
),
endings AS (
    SELECT department, duration,
        sum(count(*)) OVER (PARTITION BY department ORDER BY duration DESC)::BIGINT AS at_risk,
        count(*) FILTER (ran_out) AS stockouts,
        count(*) FILTER (NOT ran_out) AS censored
    FROM lives
    GROUP BY department, duration
)
SELECT *,
    product(1 - stockouts / at_risk) OVER (PARTITION BY department ORDER BY duration) AS survival
FROM endings
