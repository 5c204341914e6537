SELECT r.run_id, if(isnan(r.holdout_mae), NULL, r.holdout_mae) AS recorded_mae,
    count(miss) AS forecasts,
    avg(miss) AS mae,
    median(miss) AS medae,
    avg(abs(actual - 2)) AS constant_mae
FROM model_runs r LEFT JOIN evaluable e ON e.run_id = r.run_id AND e.daydate > DATE '2024-11-25'
GROUP BY ALL
