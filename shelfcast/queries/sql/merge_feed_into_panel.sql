SELECT storeid, itemsku, daydate, source_id, boh AS dailyboh,
    if(isnan(salesquantity), NULL, salesquantity) AS salesquantity, action
FROM merged
