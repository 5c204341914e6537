WITH pairs AS (
    SELECT storeid, itemsku, count(*) AS n, sum(days_to_oos) AS total FROM training GROUP BY ALL
),
encoded_rows AS (
    SELECT row_id, storeid, itemsku, 'train' AS split FROM training
    UNION ALL
    SELECT row_id, storeid, itemsku, 'holdout' FROM labelled WHERE held_out
),
evidence AS (
    SELECT row_id, split,
        coalesce(sum(n) FILTER (p.itemsku = r.itemsku), 0)::BIGINT AS sku_rows,
        coalesce(sum(total) FILTER (p.itemsku = r.itemsku), 0) AS sku_total,
        coalesce(sum(n) FILTER (p.storeid = r.storeid), 0)::BIGINT AS store_rows,
        coalesce(sum(total) FILTER (p.storeid = r.storeid), 0) AS store_total,
        (SELECT 10 * avg(days_to_oos) FROM training) AS imagined
    FROM encoded_rows r
    LEFT JOIN pairs p ON split = 'holdout' OR p.itemsku <> r.itemsku OR p.storeid <> r.storeid
    GROUP BY row_id, split
)
SELECT row_id, split,
    sku_rows, (sku_total + imagined) / (sku_rows + 10) AS sku_encoding,
    store_rows, (store_total + imagined) / (store_rows + 10) AS store_encoding
FROM evidence
