SELECT row_id, dept, coalesce(size, 0) AS training_rows, days_to_oos, mean_label
FROM labelled LEFT JOIN (
    SELECT dept, count(*) AS size, avg(days_to_oos) AS mean_label FROM training GROUP BY ALL
) USING (dept)
WHERE held_out AND days_to_oos IS NOT NULL
