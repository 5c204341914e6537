WITH seen AS (
    SELECT itemsku, row_number() OVER (ORDER BY itemsku) - 1 AS sku_code, count(*) AS trained
    FROM training
    GROUP BY itemsku
)
SELECT itemsku, sku_code,
    coalesce(trained, 0) AS training_rows,
    count(*) FILTER (held_out) AS holdout_rows
FROM labelled LEFT JOIN seen USING (itemsku)
GROUP BY ALL
