SELECT region, window_name, stratum, label, cells, vessels_gate, pings_gate, n_cells,
       (sum(if(label = 'unclassified', 0, cells)) OVER (PARTITION BY region, window_name, stratum))::BIGINT
           AS active_cells,
       label <> 'unclassified' AND (cells < 5 OR cells > 500) AS mistuned
FROM (SELECT region, window_name, stratum, label, count(*) AS cells FROM classify_cells GROUP BY ALL)
JOIN activity_gates USING (region, window_name, stratum)
