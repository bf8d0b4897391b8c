SELECT region, window_name, count(*) AS cells, sum(vessels)::BIGINT AS vessel_cell_pairs,
       sum(pings)::BIGINT AS total_pings
FROM grid_cells
GROUP BY ALL
