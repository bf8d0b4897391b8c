SELECT *, avg(CASE WHEN isodow(date) <= 3 THEN vessels END) OVER (PARTITION BY region, window_name) AS baseline,
       vessels / baseline AS uplift
FROM (
    SELECT region, window_name, date, count(DISTINCT mmsi) AS vessels, count(*) AS pings,
           count(DISTINCT CASE WHEN date = first_seen THEN mmsi END) AS new_vessels
    FROM (SELECT *, min(date) OVER (PARTITION BY region, window_name, mmsi) AS first_seen FROM window_pings)
    GROUP BY ALL
)
