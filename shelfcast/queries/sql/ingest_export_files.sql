WITH picked AS (
    SELECT file_name, line_no,
        list_sort([c FOR c IN columns_named IF c IN ('dailyboh', 'daydate', 'itemsku', 'storeid')])
            = ['dailyboh', 'daydate', 'itemsku', 'storeid'] AS header_ok,
        len(fields) = len(columns_named) AS shape_ok,
        fields[list_position(columns_named, 'storeid')] AS store_text,
        fields[list_position(columns_named, 'itemsku')] AS sku_text,
        fields[list_position(columns_named, 'daydate')] AS day_text,
        fields[list_position(columns_named, 'dailyboh')] AS boh_text
    FROM records
),
typed AS (
    SELECT *,
        if(regexp_full_match(store_text, '\d+'), try_cast(store_text AS BIGINT), NULL) AS store,
        if(regexp_full_match(sku_text, '\d+'), try_cast(sku_text AS BIGINT), NULL) AS sku,
        if(regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND day_text >= '0001',
            try_cast(day_text AS DATE), NULL) AS on_day,
        if(regexp_full_match(boh_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            try_cast(boh_text AS DOUBLE), NULL) AS boh
    FROM picked
)
SELECT file_name, line_no,
    CASE WHEN header_ok IS NOT TRUE THEN 'bad_header'
        WHEN shape_ok IS NOT TRUE THEN 'bad_shape'
        WHEN store IS NULL OR sku IS NULL THEN 'bad_key'
        WHEN on_day IS NULL THEN 'bad_date'
        WHEN boh_text NOT IN ('', 'NA', 'NaN', 'null') AND isfinite(boh) IS NOT TRUE
            THEN 'bad_balance'
        ELSE 'ok' END AS status,
    if(status = 'ok', store, NULL) AS storeid,
    if(status = 'ok', sku, NULL) AS itemsku,
    if(status = 'ok', on_day, NULL) AS daydate,
    if(status = 'ok', boh, NULL) AS dailyboh
FROM typed
