WITH findings AS (
    SELECT run_id, generated_on::DATE AS trained_on,
        (SELECT max(daydate) FROM feature_values) AS as_of,
        (
            SELECT coalesce(list(feature ORDER BY feature), [])
            FROM feature_means
            WHERE abs(current_mean - base_mean) > 0.10 * abs(base_mean)
                AND list_contains(numeric_features, feature)
        ) AS drifted_features
    FROM newest_run
)
SELECT run_id, as_of,
    (as_of - trained_on)::INTEGER AS age_days,
    as_of >= trained_on + INTERVAL 1 MONTH AS month_passed,
    drifted_features,
    month_passed OR len(drifted_features) > 0 AS retrain
FROM findings
