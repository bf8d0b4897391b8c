SELECT region, date,
       count(DISTINCT CASE WHEN transceiver = 'A' THEN mmsi END) AS class_a,
       count(DISTINCT CASE WHEN transceiver = 'B' THEN mmsi END) AS class_b,
       count(DISTINCT vessel_type) AS vessel_type_cnt
FROM clean_pings
GROUP BY ALL
