SELECT region, window_name, a.label AS all_label, coalesce(c.label, 'absent') AS commercial_label, count(*) AS cells,
       sum(a.pings)::BIGINT AS pings, coalesce(sum(c.pings), 0)::BIGINT AS commercial_pings,
       coalesce(sum(c.pings), 0) / sum(a.pings) AS commercial_share
FROM classify_cells a
LEFT JOIN commercial_cells c USING (region, window_name, cell)
WHERE a.stratum = 'all'
GROUP BY ALL
