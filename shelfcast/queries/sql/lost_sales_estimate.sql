WITH losses AS (
    SELECT storeid, itemsku,
        count(*)::INTEGER AS zero_days,
        (count(*) - count(shortfall))::INTEGER AS unknown_days,
        coalesce(sum(shortfall) FILTER (shortfall > 0), 0) AS lost_units
    FROM (
        SELECT *, dmdforecastquantity - salesquantity AS gap, if(isnan(gap), NULL, gap) AS shortfall
        FROM last_rows
    )
    WHERE is_zero
    GROUP BY ALL
)
SELECT *, lost_units / nullif(sum(lost_units) OVER (PARTITION BY storeid), 0) AS store_share
FROM losses
