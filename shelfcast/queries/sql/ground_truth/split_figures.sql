-- The sizes and period of the splits, and the errors of always predicting the mean training label.
WITH usable AS (
    SELECT *, (SELECT avg(days_to_oos) FROM training) AS mean_label
    FROM labelled
    WHERE days_to_oos IS NOT NULL AND (held_out OR NOT always_zero)
)
SELECT count(*) FILTER (NOT held_out) AS training_rows,
    count(*) FILTER (held_out) AS holdout_rows,
    min(daydate) FILTER (NOT held_out) AS period_start,
    max(daydate) FILTER (NOT held_out) AS period_end,
    any_value(mean_label) AS mean_label,
    avg(abs(days_to_oos - mean_label)) FILTER (NOT held_out) AS training_mae,
    avg(abs(days_to_oos - mean_label)) FILTER (held_out) AS holdout_mae
FROM usable
