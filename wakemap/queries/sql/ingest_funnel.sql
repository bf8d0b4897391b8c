SELECT region, date, rows_raw, coalesce(rows_bbox, 0) AS rows_bbox, coalesce(rows_clean, 0) AS rows_clean
FROM (SELECT file_date AS date, count(*) AS rows_raw FROM position_reports GROUP BY ALL)
JOIN study_regions ON true
LEFT JOIN (SELECT region, date, count(*) AS rows_bbox FROM boxed_reports GROUP BY ALL) USING (region, date)
LEFT JOIN region_daily_rows USING (region, date)
WHERE date IN (SELECT date FROM study_days)
