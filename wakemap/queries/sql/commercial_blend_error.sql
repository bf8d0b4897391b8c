SELECT region, window_name, cell, vessels, median_sog, label, true_vessels, true_median_sog,
       CASE WHEN true_median_sog + 1e-9 < 1 AND pings + 1e-9 >= pings_gate THEN 'anchored/moored'
            WHEN true_vessels + 1e-9 < vessels_gate THEN 'unclassified'
            WHEN true_median_sog + 1e-9 >= 6 THEN 'shipping lane'
            ELSE 'maneuvering/harbor' END AS true_label
FROM (
    SELECT *, quantile_cont(true_vessels, 0.9) OVER grid AS vessels_gate,
           quantile_cont(pings, 0.9) OVER grid AS pings_gate
    FROM commercial_cells
    JOIN (
        SELECT region, window_name, cell, count(DISTINCT mmsi) AS true_vessels, median(sog) AS true_median_sog
        FROM labelled_pings
        GROUP BY ALL
    ) USING (region, window_name, cell)
    WINDOW grid AS (PARTITION BY region, window_name)
)
