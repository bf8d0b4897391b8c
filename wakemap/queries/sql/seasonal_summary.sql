WITH measured AS (
    SELECT region, window_name, 'vessels' AS measure, count(DISTINCT mmsi) AS value FROM window_pings GROUP BY ALL
    UNION ALL
    SELECT region, window_name, 'vessel_cell_visits', vessel_cell_pairs FROM grid_totals
    UNION ALL
    SELECT region, window_name, regexp_extract(label, 'lane|anchored|maneuvering') || '_cells', cells
    FROM class_counts
    WHERE stratum = 'commercial'
)
SELECT region, measure,
       coalesce(max(value) FILTER (window_name = window_a), 0) AS value_a,
       coalesce(max(value) FILTER (window_name = window_b), 0) AS value_b,
       value_a / nullif(value_b, 0) AS ratio
FROM study_regions
JOIN compared_windows ON true
JOIN unnest(['vessels', 'vessel_cell_visits', 'lane_cells', 'anchored_cells', 'maneuvering_cells']) AS m(measure)
  ON true
LEFT JOIN measured USING (region, measure)
GROUP BY region, measure
