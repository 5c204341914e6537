WITH standing AS (
    SELECT * FROM issued
    QUALIFY row_number() OVER (
        PARTITION BY storeid, itemsku, daydate ORDER BY issued_at DESC, forecast_id DESC) = 1
)
SELECT daydate,
    row_number() OVER (PARTITION BY daydate ORDER BY pred, storeid, itemsku)::INTEGER AS priority,
    storeid, itemsku, days AS pred_days_to_oos, daydate + days AS risk_date
FROM standing
QUALIFY priority <= 100
