SELECT region, window_name, stratum, label, coalesce(cells, 0) AS cells,
       CASE WHEN cells IS NULL THEN 'empty' WHEN cells < 5 THEN 'small' ELSE 'large' END AS finding
FROM activity_gates
JOIN (VALUES ('anchored/moored'), ('shipping lane'), ('maneuvering/harbor')) AS classes(label) ON true
LEFT JOIN class_counts USING (region, window_name, stratum, label)
WHERE mistuned IS NOT false
