SELECT row_id, days_to_oos,
    itemsku IN (SELECT itemsku FROM training) AS sku_seen,
    storeid IN (SELECT storeid FROM training) AS store_seen
FROM labelled
WHERE held_out
