SELECT region, window_name, label, hour, count(*) AS pings, count(DISTINCT mmsi) AS vessels,
       count(*) / sum(count(*)) OVER (PARTITION BY region, window_name, label) AS ping_share
FROM labelled_pings
WHERE hour IS NOT NULL
GROUP BY region, window_name, label, hour
