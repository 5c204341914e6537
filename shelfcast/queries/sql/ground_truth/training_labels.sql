SELECT row_id, itemsku, days_to_oos
FROM training
