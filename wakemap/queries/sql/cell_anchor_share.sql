SELECT region, window_name, cell_hex, label, vessels, median_sog, anchor_share
FROM commercial_cells
LEFT JOIN (
    SELECT region, window_name, cell, avg(coalesce(status IN (1, 5), false)::INT) AS anchor_share
    FROM cell_pings
    WHERE vessel_type BETWEEN 70 AND 89
    GROUP BY ALL
) USING (region, window_name, cell)
