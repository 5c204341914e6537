SELECT row_id, days_to_oos, always_zero
FROM labelled
WHERE held_out
