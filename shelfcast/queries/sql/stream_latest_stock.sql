SELECT storeid, itemsku, daydate, message_id, boh AS dailyboh
FROM winners
QUALIFY daydate = max(daydate) OVER (PARTITION BY storeid, itemsku)
