WITH known AS (
    SELECT *,
        min(daydate) FILTER (is_zero) OVER so_far AS oos_date,
        bool_and(is_zero) OVER so_far AS always_zero
    FROM (
        SELECT *, unnest([DATE '2024-11-15', DATE '2024-11-20', DATE '2024-11-25']) AS cutoff
        FROM stock
    )
    WHERE daydate <= cutoff
    WINDOW so_far AS (PARTITION BY cutoff, storeid, itemsku)
)
SELECT cutoff, row_id, storeid, itemsku, daydate, oos_date,
    (oos_date - daydate)::INTEGER AS days_to_oos
FROM known
WHERE daydate <= oos_date AND NOT always_zero
