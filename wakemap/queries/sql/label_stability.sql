WITH present AS (SELECT DISTINCT region, window_name, seq FROM commercial_cells JOIN study_windows USING (window_name))
SELECT a.region, a.window_name AS window_a, b.window_name AS window_b, label,
       count(*) FILTER (c.window_name = a.window_name) AS cells_a,
       count(*) FILTER (c.window_name = b.window_name) AS cells_b,
       count(*) - count(DISTINCT cell) AS shared, count(DISTINCT cell) AS either,
       (count(*) - count(DISTINCT cell)) / count(DISTINCT cell) AS jaccard
FROM present a
JOIN present b ON a.region = b.region AND a.seq < b.seq
JOIN commercial_cells c ON c.region = a.region AND c.window_name IN (a.window_name, b.window_name)
WHERE label <> 'unclassified'
GROUP BY ALL
