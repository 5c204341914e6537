WITH before_feed AS (
    SELECT storeid, itemsku, daydate,
        min(daydate) FILTER (is_zero) OVER (PARTITION BY storeid, itemsku) - daydate AS old_days
    FROM last_rows
),
after_feed AS (
    SELECT *,
        min(daydate) FILTER (boh = 0) OVER (PARTITION BY storeid, itemsku) - daydate AS new_days,
        avg(boh) OVER (PARTITION BY storeid, itemsku ORDER BY daydate ROWS 6 PRECEDING)
            AS boh_mean_7
    FROM merged
)
SELECT storeid, itemsku, daydate,
    action = 'inserted' AS is_new,
    if(old_days >= 0, old_days, NULL)::INTEGER AS old_days_to_oos,
    if(new_days >= 0, new_days, NULL)::INTEGER AS days_to_oos,
    boh_mean_7
FROM after_feed LEFT JOIN before_feed USING (storeid, itemsku, daydate)
