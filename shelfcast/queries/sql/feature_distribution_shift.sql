WITH cumulative AS (
    SELECT dept, feature,
        count(*) FILTER (side = 'base') OVER up_to AS base_up_to,
        count(*) FILTER (side = 'current') OVER up_to AS current_up_to,
        count(*) FILTER (side = 'base') OVER whole AS base_count,
        count(*) FILTER (side = 'current') OVER whole AS current_count
    FROM feature_values
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY dept, feature),
        up_to AS (PARTITION BY dept, feature ORDER BY value)
),
gaps AS (
    SELECT dept, feature, base_count, current_count,
        max(abs(base_up_to * current_count - current_up_to * base_count)) AS gap
    FROM cumulative
    WHERE base_count > 0 AND current_count > 0
    GROUP BY ALL
)
SELECT dept AS department, feature, base_count, current_count,
    gap / (base_count * current_count) AS max_gap,
    10 * gap > base_count * current_count AS shifted
FROM gaps
