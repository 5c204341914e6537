SELECT itemsku, count(*) AS training_rows
FROM training
GROUP BY ALL
