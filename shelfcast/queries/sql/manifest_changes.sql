WITH newest AS (
    SELECT * FROM oos_manifests
    QUALIFY row_number() OVER (
        PARTITION BY storeid ORDER BY generated_on DESC, manifest_id DESC) = 1
),
old_list AS (
    SELECT DISTINCT storeid, unnest(itemsku) AS sku_text, true AS was_listed FROM newest
),
this_month AS (
    SELECT storeid, itemsku::VARCHAR AS sku_text, always_zero FROM series
)
SELECT storeid, sku_text,
    CASE WHEN always_zero THEN if(was_listed, 'kept', 'added')
        WHEN always_zero IS NULL THEN 'unknown' ELSE 'cleared' END AS change
FROM old_list FULL JOIN this_month USING (storeid, sku_text)
WHERE sku_text IS NOT NULL AND (was_listed OR always_zero)
