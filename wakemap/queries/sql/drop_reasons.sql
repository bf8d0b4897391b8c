SELECT region, date,
       CASE WHEN mmsi IS NULL THEN 'mmsi_null'
            WHEN mmsi NOT BETWEEN 100000000 AND 999999999 THEN 'mmsi_range'
            WHEN sog IS NULL THEN 'sog_null'
            WHEN sog < 0 THEN 'sog_negative'
            WHEN sog > 40 THEN 'sog_over_40' END AS reason,
       count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM boxed_reports
WHERE reason IS NOT NULL
GROUP BY ALL
