SELECT storeid,
    CASE WHEN held_out THEN if(days_to_oos IS NULL, 'holdout_unlabelled', 'holdout_labelled')
        WHEN always_zero THEN 'always_zero'
        WHEN oos_date IS NULL THEN 'never_out'
        WHEN days_to_oos IS NULL THEN 'after_stockout'
        ELSE 'train' END AS fate,
    count(*) AS row_count,
    count(DISTINCT itemsku) AS sku_count,
    avg(days_to_oos) AS mean_label
FROM labelled
GROUP BY ALL
