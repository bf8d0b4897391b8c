SELECT region, window_name, first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_pings,
       first(hour ORDER BY n, hour) AS trough_hour, min(n) AS trough_pings, max(n) / min(n) AS ratio
FROM (SELECT region, window_name, hour(base_date_time) AS hour, count(*) AS n FROM window_pings GROUP BY ALL)
WHERE hour IS NOT NULL
GROUP BY ALL
