-- Of the raw features only.
WITH ranked AS (
    SELECT feature, value,
        count(*) OVER (PARTITION BY feature ORDER BY value) AS through,
        count(*) OVER (PARTITION BY feature) AS n
    FROM feature_values
    WHERE side = 'base' AND value IS NOT NULL AND id IN (SELECT row_id FROM training)
)
SELECT feature, decile, min(value) AS feature_value,
    (SELECT count(*) FROM labelled WHERE held_out) AS scored_rows
FROM ranked JOIN range(1, 10) tenths(decile) ON 10 * through >= decile * n
GROUP BY feature, decile
