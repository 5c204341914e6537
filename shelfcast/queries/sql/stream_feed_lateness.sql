WITH messages AS (
    SELECT *, CASE WHEN storeid IS NOT NULL AND itemsku IS NOT NULL
        THEN (sent_at::DATE - daydate)::INTEGER END AS delay
    FROM inventory_feed
)
SELECT sent_at::DATE AS sent_on, storeid,
    count(DISTINCT message_id) AS messages,
    count(*) - count(DISTINCT message_id) AS redelivered,
    count(DISTINCT message_id) FILTER (delay IS NULL) AS unusable,
    count(DISTINCT message_id) FILTER (delay > 1) AS late,
    max(delay) AS max_delay_days
FROM messages
GROUP BY ALL
