SELECT run_id, actual AS days_to_oos,
    count(*) AS forecasts,
    avg(pred) AS mean_pred,
    avg(miss) AS mae,
    count(*) FILTER (days > actual) AS too_late,
    count(*) FILTER (days < actual) AS too_early
FROM evaluable
GROUP BY ALL
