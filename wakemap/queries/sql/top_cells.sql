SELECT region, window_name,
       (row_number() OVER (PARTITION BY region, window_name ORDER BY vessels DESC, cell))::INT AS rank,
       cell_hex, vessels, pings,
       floor((median_sog + 1e-9) * 10 + 0.5) / 10 AS med_sog, floor((avg_sog + 1e-9) * 10 + 0.5) / 10 AS avg_sog
FROM grid_cells
QUALIFY rank <= 10
