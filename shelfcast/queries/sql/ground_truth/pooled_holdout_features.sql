SELECT row_id,
    (daydate IN (DATE '2024-11-11', DATE '2024-11-28'))::INTEGER AS is_holiday,
    avg(boh) OVER (PARTITION BY itemsku ORDER BY daydate, row_id ROWS 13 PRECEDING) AS boh_mean_14,
    boh
FROM stock
QUALIFY daydate > DATE '2024-11-25'
