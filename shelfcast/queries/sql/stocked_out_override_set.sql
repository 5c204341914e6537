SELECT storeid, itemsku, bool_or(trained) AS in_training, bool_or(NOT trained) AS zero_in_holdout
FROM (
    SELECT storeid, itemsku, true AS trained FROM training
    UNION ALL
    SELECT storeid, itemsku, false FROM labelled WHERE held_out AND is_zero
)
GROUP BY ALL
