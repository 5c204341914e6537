SELECT row_id, s.storeid, itemsku, daydate, boh AS dailyboh
FROM stock s ANTI JOIN listed l ON l.storeid = s.storeid AND l.sku_text = s.itemsku::VARCHAR
