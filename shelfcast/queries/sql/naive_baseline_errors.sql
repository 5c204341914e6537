WITH cases AS (
    SELECT if(held_out, 'holdout', 'train') AS split, days_to_oos,
        unnest(['mean', 'median', 'days_of_cover']) AS baseline,
        unnest([
            (SELECT avg(days_to_oos) FROM training),
            (SELECT median(days_to_oos) FROM training),
            CASE WHEN boh IS NOT NULL AND if(isnan(avg_sales_last7), NULL, avg_sales_last7) > 0
                THEN greatest(boh, 0) / avg_sales_last7 END
        ]) AS guess
    FROM labelled
    WHERE days_to_oos IS NOT NULL AND (held_out OR NOT always_zero)
),
wanted AS (
    SELECT split, unnest(['mean', 'median', 'days_of_cover']) AS baseline
    FROM (VALUES ('train'), ('holdout')) splits(split)
)
SELECT split, baseline,
    count(guess) AS scored_rows,
    avg(abs(guess - days_to_oos)) AS mae,
    median(abs(guess - days_to_oos)) AS medae
FROM wanted LEFT JOIN cases USING (split, baseline)
GROUP BY ALL
