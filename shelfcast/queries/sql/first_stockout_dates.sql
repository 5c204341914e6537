SELECT *
FROM series LEFT JOIN (
    SELECT storeid, itemsku,
        min(daydate) FILTER (is_zero) AS oos_date_at_cutoff,
        bool_and(is_zero) AS always_zero_at_cutoff
    FROM stock
    WHERE daydate <= DATE '2024-11-25'
    GROUP BY ALL
) USING (storeid, itemsku)
