SELECT daydate, feature,
    count(value) AS n,
    avg(value) AS day_mean,
    base_mean,
    coalesce(abs(day_mean - base_mean) > 0.10 * abs(base_mean), false) AS drifted
FROM feature_values JOIN feature_means USING (feature)
WHERE side = 'current'
GROUP BY daydate, feature, base_mean
