SELECT storeid,
    current_date::VARCHAR AS generated_on,
    count(*) FILTER (always_zero) AS sku_count,
    coalesce(list(itemsku::VARCHAR ORDER BY itemsku) FILTER (always_zero), []) AS itemsku
FROM series
GROUP BY storeid
