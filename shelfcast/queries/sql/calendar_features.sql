SELECT row_id, daydate,
    coalesce(l.dayofweek, isodow(daydate) - 1) AS dayofweek,
    l.dayofweek IS NULL AS was_derived,
    is_holiday
FROM labelled l
