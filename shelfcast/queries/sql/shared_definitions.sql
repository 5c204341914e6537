-- Definitions that the other statements build on. NaN means missing, so it becomes null here.
WITH stock AS (
    SELECT *,
        CASE WHEN NOT isnan(dailyboh) THEN dailyboh END AS boh,
        coalesce(dailyboh = 0, false) AS is_zero,
        coalesce(nullif(lower(trim(department, ' ')), ''), 'unknown') AS dept
    FROM inventory_daily
),
-- The last-written row of each store, SKU and day.
last_rows AS (
    SELECT * FROM stock
    QUALIFY row_id = max(row_id) OVER (PARTITION BY storeid, itemsku, daydate)
),
series AS (
    SELECT storeid, itemsku,
        min(daydate) FILTER (is_zero) AS oos_date,
        bool_and(is_zero) AS always_zero
    FROM stock
    GROUP BY ALL
),
labelled AS (
    SELECT *,
        CASE WHEN daydate <= oos_date THEN (oos_date - daydate)::INTEGER END AS days_to_oos,
        (daydate BETWEEN DATE '2024-11-28' AND DATE '2024-11-30')::INTEGER AS is_holiday,
        daydate > DATE '2024-11-25' AS held_out
    FROM stock JOIN series USING (storeid, itemsku)
),
training AS (
    SELECT * FROM labelled WHERE NOT held_out AND days_to_oos IS NOT NULL AND NOT always_zero
),
rolled AS (
    SELECT row_id,
        avg(boh) OVER last_3 AS boh_mean_3,
        coalesce(stddev_samp(boh) OVER last_3, 0) AS boh_std_3,
        avg(boh) OVER last_7 AS boh_mean_7,
        coalesce(stddev_samp(boh) OVER last_7, 0) AS boh_std_7
    FROM stock
    WINDOW last_3 AS (PARTITION BY storeid, itemsku ORDER BY daydate, row_id ROWS 2 PRECEDING),
        last_7 AS (PARTITION BY storeid, itemsku ORDER BY daydate, row_id ROWS 6 PRECEDING)
),
-- The last-sent usable message of each store, SKU and day.
winners AS (
    SELECT *,
        CASE WHEN NOT isnan(dailyboh) THEN dailyboh END AS boh,
        coalesce(dailyboh = 0, false) AS is_zero,
        coalesce(nullif(lower(trim(department, ' ')), ''), 'unknown') AS dept
    FROM inventory_feed
    WHERE storeid IS NOT NULL AND itemsku IS NOT NULL AND daydate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY storeid, itemsku, daydate ORDER BY sent_at DESC, message_id DESC) = 1
),
merged AS (
    SELECT storeid, itemsku, daydate,
        coalesce(w.message_id, e.row_id) AS source_id,
        if(w.message_id IS NULL, e.boh, w.boh) AS boh,
        if(w.message_id IS NULL, e.salesquantity, w.salesquantity) AS salesquantity,
        CASE WHEN w.message_id IS NULL THEN 'kept'
            WHEN e.row_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM last_rows e FULL JOIN winners w USING (storeid, itemsku, daydate)
),
-- One row per raw feature of each export row ('base') and each winner of a new day ('current').
feature_values AS (
    SELECT side, id, store, dept, daydate, feature, if(isnan(value), NULL, value) AS value
    FROM (
        SELECT 'base' AS side, row_id AS id, storeid AS store, * EXCLUDE (row_id) FROM stock
        UNION ALL BY NAME
        SELECT 'current' AS side, message_id AS id, storeid AS store,
            * EXCLUDE (message_id, sent_at)
        FROM winners WHERE daydate > DATE '2024-11-30'
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (
        mproductid, storeid, aisle, section, positionnumber, dayofweek, salesquantity,
        avg_sales_50to8, avg_sales_last7, dmdforecastquantity, ldefforecastquantity, currentboh,
        dailyboh, positivebohflag, mdq, bohgtmdqflag, ooscount, imsquantity, imspickquantity,
        imsbackroomquantity, imsboh, imsbackroomboh, shippedquantity, dayssincelastsale))
),
feature_means AS (
    SELECT feature,
        count(value) FILTER (side = 'base') AS base_count,
        count(value) FILTER (side = 'current') AS current_count,
        avg(value) FILTER (side = 'base') AS base_mean,
        avg(value) FILTER (side = 'current') AS current_mean
    FROM feature_values
    GROUP BY ALL
),
listed AS (
    SELECT DISTINCT storeid, unnest(itemsku) AS sku_text FROM oos_manifests
),
issued AS (
    SELECT DISTINCT *, round_even(greatest(pred, 0), 0)::INTEGER AS days
    FROM (SELECT * FROM forecast_log WHERE NOT isnan(pred))
),
evaluable AS (
    SELECT *, (oos_date - daydate)::INTEGER AS actual, abs(pred - (oos_date - daydate)) AS miss
    FROM issued JOIN series USING (storeid, itemsku)
    WHERE daydate <= oos_date
),
last_forecasts AS (
    SELECT * FROM issued
    QUALIFY row_number() OVER (
        PARTITION BY storeid, itemsku ORDER BY daydate DESC, issued_at DESC, forecast_id DESC) = 1
),
newest_run AS (
    SELECT * FROM model_runs ORDER BY generated_on DESC, run_id DESC LIMIT 1
),
-- The trimmed RFC 4180 fields of every export line; null where the quoting is broken.
split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            trim(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ' ')
            FOR f IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM export_lines
),
headers AS (
    SELECT file_name, raw_text AS header_text,
        [lower(trim(f, ' ')) FOR f IN coalesce(fields, string_split(raw_text, ','))]
            AS columns_named
    FROM split_lines
    WHERE line_no = 1
),
records AS (
    SELECT * FROM split_lines LEFT JOIN headers USING (file_name)
    WHERE raw_text <> '' AND raw_text IS DISTINCT FROM header_text
)
