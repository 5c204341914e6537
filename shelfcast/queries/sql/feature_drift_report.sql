SELECT *,
    abs(current_mean - base_mean) / nullif(abs(base_mean), 0) AS relative_change,
    coalesce(relative_change > 0.10 OR (base_mean = 0 AND current_mean <> 0), false) AS drifted
FROM feature_means
