SELECT DISTINCT request_id, r.storeid, itemsku,
    if(r.storeid + itemsku IS NOT NULL AND json_type(fields) = 'OBJECT', 'scored', 'rejected')
        AS status,
    if(status = 'scored', sku_text IS NOT NULL, NULL) AS overridden,
    try_cast(fields->>'dailyboh' AS DOUBLE)
        / nullif(try_cast(fields->>'avg_sales_last7' AS DOUBLE), 0) AS cover
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS fields FROM score_requests) r
LEFT JOIN listed l ON l.storeid = r.storeid AND sku_text = itemsku::VARCHAR
