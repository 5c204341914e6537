SELECT run_id, days AS pred_days_to_oos,
    count(*) AS forecasts,
    quantile_cont(actual, 0.1) AS earliest_days,
    quantile_cont(actual, 0.5) AS median_days,
    quantile_cont(actual, 0.9) AS latest_days,
    count(*) FILTER (actual < days) / count(*) AS sooner_share
FROM evaluable
GROUP BY ALL
