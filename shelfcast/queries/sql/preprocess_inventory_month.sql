SELECT row_id, if(held_out, 'holdout', 'train') AS split,
    storeid, itemsku, daydate, boh AS dailyboh, is_holiday, oos_date, days_to_oos,
    boh_mean_3, boh_std_3, boh_mean_7, boh_std_7
FROM labelled JOIN rolled USING (row_id)
WHERE held_out OR (days_to_oos IS NOT NULL AND NOT always_zero)
