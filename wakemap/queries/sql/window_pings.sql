SELECT *
FROM clean_pings
JOIN study_days USING (date)
