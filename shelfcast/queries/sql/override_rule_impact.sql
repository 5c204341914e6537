WITH policies AS (
    SELECT e.*,
        unnest(['raw', 'rounded', 'always_zero', 'ever_zero', 'manifest']) AS policy,
        unnest([false, false, always_zero, oos_date IS NOT NULL, sku_text IS NOT NULL]) AS forced
    FROM evaluable e LEFT JOIN listed l ON l.storeid = e.storeid AND sku_text = itemsku::VARCHAR
)
SELECT run_id, policy,
    count(*) AS forecasts,
    count(*) FILTER (forced) AS overridden,
    avg(abs(CASE WHEN forced THEN 0 WHEN policy = 'raw' THEN pred ELSE days END - actual)) AS mae
FROM policies
GROUP BY ALL
