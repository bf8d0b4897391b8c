SELECT region, window_name, stratum, count(*) AS n_cells,
       percentile_cont(0.9) WITHIN GROUP (ORDER BY vessels) AS vessels_gate,
       percentile_cont(0.9) WITHIN GROUP (ORDER BY pings) AS pings_gate
FROM strata
GROUP BY ALL
