WITH pairs AS (
    SELECT feature,
        CASE WHEN days_to_oos IS NOT NULL THEN value END AS x,
        CASE WHEN value IS NOT NULL THEN days_to_oos END AS y
    FROM feature_values LEFT JOIN training ON id = row_id
    WHERE side = 'base'
)
SELECT feature, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
