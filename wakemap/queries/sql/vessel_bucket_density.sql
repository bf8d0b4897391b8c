SELECT region, window_name, cell,
       CASE WHEN vessel_type // 10 = 7 THEN 'cargo'
            WHEN vessel_type // 10 = 8 THEN 'tanker'
            WHEN vessel_type = 30 THEN 'fishing'
            WHEN vessel_type // 10 = 6 THEN 'passenger'
            WHEN vessel_type IN (31, 32, 52) THEN 'tug/tow'
            ELSE 'other/unknown' END AS bucket,
       count(DISTINCT mmsi) AS vessels, count(*) AS pings,
       median(sog) AS median_sog, avg(sog) AS avg_sog
FROM cell_pings
GROUP BY ALL
