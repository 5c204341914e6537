SELECT * FROM (
    SELECT f.storeid, itemsku, daydate,
        (SELECT max(daydate) FROM forecast_log) AS as_of,
        sku_text IS NOT NULL AS overridden,
        if(overridden, 0, days) AS pred_days_to_oos,
        daydate + pred_days_to_oos AS risk_date
    FROM last_forecasts f
    LEFT JOIN listed l ON l.storeid = f.storeid AND sku_text = itemsku::VARCHAR
)
WHERE risk_date <= as_of + 3
