SELECT region, file_date AS date, mmsi, sog
FROM position_reports
JOIN study_regions ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
WHERE file_date IN (SELECT date FROM study_days)
