SELECT region, window_name, parent, lower(hex(parent)) AS parent_hex, count(DISTINCT cell) AS cells,
       count(DISTINCT mmsi) AS vessels, count(*) AS pings,
       median(sog) AS median_sog, avg(sog) AS avg_sog
FROM (
    SELECT *, if(resolution <= 6, cell, (cell - ((resolution - 6)::BIGINT << 52)) | ((1 << 27) - 1)) AS parent
    FROM cell_pings
)
GROUP BY ALL
