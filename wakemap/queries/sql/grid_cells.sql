SELECT region, window_name, cell, lower(hex(cell)) AS cell_hex,
       count(DISTINCT mmsi) AS vessels, count(*) AS pings,
       median(sog) AS median_sog, avg(sog) AS avg_sog
FROM cell_pings
GROUP BY ALL
