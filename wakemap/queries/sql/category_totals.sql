SELECT region, window_name, category, count(*) AS cells, sum(pings)::BIGINT AS pings,
       floor((avg(median_sog) + 1e-9) * 10 + 0.5) / 10 AS med_sog
FROM grid_cells_by_type
GROUP BY ALL
