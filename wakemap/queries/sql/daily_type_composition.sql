SELECT region, date, vessel_type,
       count(DISTINCT CASE WHEN transceiver = 'A' THEN mmsi END) AS class_a,
       count(DISTINCT CASE WHEN transceiver = 'B' THEN mmsi END) AS class_b,
       count(DISTINCT mmsi) AS cnt
FROM clean_pings
GROUP BY ALL
