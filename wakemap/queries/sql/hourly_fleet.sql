SELECT region, date_trunc('hour', base_date_time) AS hour_start, count(*) AS pings,
       count(DISTINCT (mmsi, base_date_time)) AS fixes, count(DISTINCT mmsi) AS vessels
FROM clean_pings
WHERE base_date_time IS NOT NULL
GROUP BY ALL
