WITH judged AS (
    SELECT run_id, horizon, days <= horizon AS alerted,
        EXISTS (
            SELECT 1 FROM stock s
            WHERE s.storeid = f.storeid AND s.itemsku = f.itemsku AND s.is_zero
                AND s.daydate BETWEEN f.daydate AND f.daydate + horizon
        ) AS ran_out
    FROM (SELECT *, unnest([1, 3, 7]) AS horizon FROM issued) f
    WHERE daydate >= (SELECT min(daydate) FROM stock)
        AND daydate + horizon <= (SELECT max(daydate) FROM stock)
)
SELECT run_id, horizon,
    count(*) FILTER (alerted AND ran_out) AS true_alerts,
    count(*) FILTER (alerted AND NOT ran_out) AS false_alerts,
    count(*) FILTER (NOT alerted AND ran_out) AS missed,
    count(*) FILTER (NOT alerted AND NOT ran_out) AS quiet,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(true_alerts + missed, 0) AS alert_recall
FROM judged
GROUP BY run_id, horizon
