SELECT row_id, itemsku,
    [if(isnan(v), NULL, v) FOR v IN [
        mproductid, storeid, aisle, section, positionnumber, dayofweek, salesquantity,
        avg_sales_50to8, avg_sales_last7, dmdforecastquantity, ldefforecastquantity, currentboh,
        dailyboh, positivebohflag, mdq, bohgtmdqflag, ooscount, imsquantity, imspickquantity,
        imsbackroomquantity, imsboh, imsbackroomboh, shippedquantity, dayssincelastsale,
        is_holiday, boh_mean_3, boh_std_3, boh_mean_7, boh_std_7
    ]::DOUBLE[]] AS features,
    days_to_oos
FROM training JOIN rolled USING (row_id)
