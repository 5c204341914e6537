SELECT row_id, storeid, itemsku, daydate, boh_mean_3, boh_std_3, boh_mean_7, boh_std_7
FROM stock JOIN rolled USING (row_id)
