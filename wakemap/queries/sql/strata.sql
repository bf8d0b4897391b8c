SELECT region, window_name, stratum, cell, cell_hex, sum(vessels)::BIGINT AS vessels, sum(pings)::BIGINT AS pings,
       weighted_avg(median_sog, pings) AS median_sog, weighted_avg(avg_sog, pings) AS avg_sog
FROM (
    SELECT *, 'all' AS stratum FROM grid_cells
    UNION ALL BY NAME
    SELECT *, 'commercial' AS stratum FROM grid_cells_by_type WHERE lower(category) IN ('cargo', 'tanker')
)
GROUP BY ALL
