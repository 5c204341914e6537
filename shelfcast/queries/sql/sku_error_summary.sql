SELECT run_id,
    count(*) AS skus,
    avg(mae) AS mean_mae,
    stddev_samp(mae) AS std_mae,
    min(mae) AS min_mae,
    quantile_cont(mae, 0.5) AS p50,
    quantile_cont(mae, 0.75) AS p75,
    quantile_cont(mae, 0.9) AS p90,
    max(mae) AS max_mae
FROM (SELECT run_id, itemsku, avg(miss) AS mae FROM evaluable GROUP BY ALL)
GROUP BY ALL
