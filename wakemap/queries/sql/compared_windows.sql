SELECT names[1] AS window_a, names[2] AS window_b
FROM (SELECT list(window_name ORDER BY seq) AS names FROM study_windows)
WHERE len(names) >= 2
