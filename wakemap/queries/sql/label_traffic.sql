SELECT region, date, coalesce(label, 'unmapped') AS label, count(*) AS pings,
       count(*) FILTER (sog < 1) AS stopped_pings, count(DISTINCT mmsi) AS vessels
FROM indexed_pings
LEFT JOIN (
    SELECT region, cell, label
    FROM commercial_cells
    WHERE window_name = (SELECT arg_min(window_name, seq) FROM study_windows)
) USING (region, cell)
WHERE lower(category) IN ('cargo', 'tanker')
GROUP BY ALL
