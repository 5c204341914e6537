SELECT forecast_id, run_id, f.storeid, f.itemsku, f.daydate,
    min(m.daydate) AS zero_date,
    count(m.daydate) > 0 AS confirmed
FROM issued f
LEFT JOIN inventory_feed m ON m.storeid = f.storeid AND m.itemsku = f.itemsku AND m.dailyboh = 0
    AND m.daydate BETWEEN f.daydate AND f.daydate + 3
WHERE f.daydate > DATE '2024-11-30' AND days <= 3
GROUP BY ALL
