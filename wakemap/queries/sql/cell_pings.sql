SELECT *
FROM indexed_pings
JOIN study_days USING (date)
