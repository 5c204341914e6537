WITH carried AS (
    SELECT s.storeid, s.itemsku, s.daydate, s.boh, s.is_zero,
        e.boh + s.shippedquantity - s.salesquantity AS due
    FROM last_rows s
    LEFT JOIN last_rows e
        ON e.storeid = s.storeid AND e.itemsku = s.itemsku AND e.daydate = s.daydate - 1
),
judged AS (
    SELECT storeid, itemsku, daydate, is_zero,
        if(isnan(due), NULL, due) AS expected_boh,
        boh - expected_boh AS gap,
        CASE WHEN gap IS NULL THEN 'unknown' WHEN gap < -0.001 THEN 'short'
            WHEN gap > 0.001 THEN 'over' ELSE 'balanced' END AS status
    FROM carried
),
first_outs AS (
    SELECT storeid, itemsku, min(daydate) AS out_on, arg_min(status, daydate) AS out_status
    FROM judged
    WHERE is_zero
    GROUP BY ALL
)
SELECT storeid, itemsku, daydate, expected_boh, gap, status,
    coalesce(out_status = 'short' AND daydate <= out_on, false) AS suspect_label
FROM judged LEFT JOIN first_outs USING (storeid, itemsku)
