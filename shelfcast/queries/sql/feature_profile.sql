SELECT store AS storeid, feature,
    count(value) AS present,
    count(*) - count(value) AS missing,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value
FROM feature_values
WHERE side = 'base'
GROUP BY ALL
