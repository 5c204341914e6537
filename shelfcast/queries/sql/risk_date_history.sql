WITH standing AS (
    SELECT as_of, storeid, itemsku, daydate AS forecast_date, daydate + days AS risk_date
    FROM (SELECT DISTINCT daydate AS as_of FROM issued) JOIN issued ON daydate <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, storeid, itemsku
        ORDER BY daydate DESC, issued_at DESC, forecast_id DESC) = 1
)
SELECT *,
    (risk_date - lag(risk_date) OVER (PARTITION BY storeid, itemsku ORDER BY as_of))::INTEGER
        AS moved_days
FROM standing
