WITH steps AS (
    SELECT mmsi, date_diff('second', lag(moment) OVER track, moment) / 3600 AS hours,
           2 * 6371 * asin(sqrt(pow(sin((phi - lag(phi) OVER track) / 2), 2)
               + cos(phi) * cos(lag(phi) OVER track) * pow(sin((east - lag(east) OVER track) / 2), 2))) AS km
    FROM (
        SELECT DISTINCT mmsi, base_date_time AS moment, radians(latitude) AS phi, radians(longitude) AS east
        FROM valid_reports
        WHERE base_date_time IS NOT NULL
    )
    WINDOW track AS (PARTITION BY mmsi ORDER BY moment, phi, east)
)
SELECT mmsi, count(*) AS fixes, count(*) FILTER (km > 1 + 74.08 * hours) AS jumps,
       max(km) FILTER (km > 1 + 74.08 * hours) AS max_jump_km
FROM steps
GROUP BY mmsi
HAVING jumps > 0
