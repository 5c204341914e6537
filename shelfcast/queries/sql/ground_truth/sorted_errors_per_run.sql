SELECT run_id, list(miss ORDER BY miss) AS errors
FROM evaluable
GROUP BY ALL
