SELECT run_id, itemsku,
    count(*) AS forecasts, count(DISTINCT storeid) AS stores, avg(miss) AS item_mae
FROM evaluable
GROUP BY ALL
