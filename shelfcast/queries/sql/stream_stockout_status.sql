SELECT storeid, itemsku,
    count(*)::INTEGER AS days_seen,
    (count(*) FILTER (is_zero))::INTEGER AS zero_days,
    min(daydate) FILTER (is_zero) AS oos_date,
    bool_and(is_zero) AS always_zero
FROM winners
GROUP BY ALL
