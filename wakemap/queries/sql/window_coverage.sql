SELECT region, window_name, date, strftime(date, 'ais-%Y-%m-%d.csv.zst') AS file_name,
       date IN (SELECT file_date FROM position_reports) AS arrived,
       coalesce(rows_clean, 0) AS pings,
       (sum(coalesce(rows_clean, 0)) OVER (PARTITION BY region, window_name))::BIGINT AS window_pings
FROM study_days
JOIN study_regions ON true
LEFT JOIN region_daily_rows USING (region, date)
