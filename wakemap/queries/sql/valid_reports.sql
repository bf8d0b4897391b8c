SELECT *
FROM position_reports
WHERE latitude BETWEEN -90 AND 90
  AND longitude BETWEEN -180 AND 180
  AND sog BETWEEN 0 AND 40
  AND mmsi BETWEEN 100000000 AND 999999999
