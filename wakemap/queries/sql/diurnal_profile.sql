SELECT region, window_name, hour, count(*) AS pings, count(DISTINCT cell) AS active_cells
FROM cell_pings
GROUP BY ALL
