SELECT DISTINCT f.forecast_id, f.storeid, f.itemsku, f.daydate,
    sku_text IS NOT NULL AS overridden,
    if(overridden, 0, days) AS pred_days_to_oos
FROM forecast_log f
LEFT JOIN issued USING (forecast_id)
LEFT JOIN listed l ON l.storeid = f.storeid AND sku_text = f.itemsku::VARCHAR
