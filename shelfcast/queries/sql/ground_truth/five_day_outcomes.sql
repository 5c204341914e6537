SELECT DISTINCT storeid, itemsku, coalesce(days_to_oos <= 5, false) AS ran_out
FROM labelled
WHERE daydate = DATE '2024-11-25' AND (oos_date IS NULL OR days_to_oos > 0)
