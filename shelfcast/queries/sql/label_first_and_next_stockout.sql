SELECT row_id, storeid, itemsku, daydate, days_to_oos,
    min(daydate) FILTER (is_zero) OVER (
        PARTITION BY storeid, itemsku ORDER BY daydate DESC) AS next_oos_date,
    (next_oos_date - daydate)::INTEGER AS days_to_next_oos
FROM labelled
