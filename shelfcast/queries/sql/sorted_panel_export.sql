SELECT row_id, row_number() OVER (ORDER BY itemsku, daydate, row_id) AS sort_position,
    storeid, itemsku, daydate
FROM stock
