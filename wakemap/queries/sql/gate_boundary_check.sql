SELECT region, window_name, label, count(*) AS cells, min(pings) AS min_pings, max(pings) AS max_pings,
       floor(avg(pings) + 0.5)::BIGINT AS avg_pings
FROM commercial_cells
WHERE median_sog + 1e-9 < 1
GROUP BY ALL
