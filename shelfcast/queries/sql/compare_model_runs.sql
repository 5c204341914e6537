WITH kept AS (
    SELECT * FROM evaluable
    QUALIFY row_number() OVER (
        PARTITION BY run_id, storeid, itemsku, daydate
        ORDER BY issued_at DESC, forecast_id DESC) = 1
)
SELECT a.run_id AS run_a, b.run_id AS run_b,
    count(*) AS snapshots,
    avg(a.miss) AS mae_a,
    avg(b.miss) AS mae_b,
    count(*) FILTER (a.miss < b.miss) AS a_wins,
    count(*) FILTER (b.miss < a.miss) AS b_wins
FROM kept a JOIN kept b USING (storeid, itemsku, daydate)
WHERE a.run_id < b.run_id
GROUP BY ALL
