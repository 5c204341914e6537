SELECT feature, list(value ORDER BY value) AS sorted_values
FROM feature_values
WHERE side = 'base' AND value IS NOT NULL
GROUP BY ALL
