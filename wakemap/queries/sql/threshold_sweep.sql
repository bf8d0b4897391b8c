WITH gates AS (
    SELECT region, window_name, unnest([0.8, 0.9, 0.95])::DOUBLE AS gate_level,
           unnest(quantile_cont(vessels, [0.8, 0.9, 0.95])) AS vessels_gate,
           unnest(quantile_cont(pings, [0.8, 0.9, 0.95])) AS pings_gate
    FROM commercial_cells
    GROUP BY region, window_name
),
relabelled AS (
    SELECT region, window_name, gate_level, anchor::DOUBLE AS anchor_sog_max, lane::DOUBLE AS lane_sog_min,
           CASE WHEN median_sog + 1e-9 < anchor AND pings + 1e-9 >= pings_gate THEN 'anchored/moored'
                WHEN vessels + 1e-9 < vessels_gate THEN 'unclassified'
                WHEN median_sog + 1e-9 >= lane THEN 'shipping lane'
                ELSE 'maneuvering/harbor' END AS new_label,
           label AS usual
    FROM commercial_cells
    JOIN gates USING (region, window_name), unnest([0.5, 1, 2]) AS a(anchor), unnest([4, 6, 8]) AS l(lane)
)
SELECT region, window_name, gate_level, anchor_sog_max, lane_sog_min, new_label AS label,
       count(*) AS cells, count(*) FILTER (new_label <> usual) AS changed
FROM relabelled
GROUP BY ALL
