WITH reported AS (SELECT window_name FROM study_days WHERE date IN (SELECT file_date FROM position_reports))
SELECT *, va - vb AS diff, coalesce(nullif(quantile_cont(abs(va - vb), 0.98) OVER (PARTITION BY region), 0), 1) AS vmax,
       least(greatest(0.5 + diff / (2 * vmax), 0), 1) AS t
FROM (
    SELECT region, cell, lower(hex(cell)) AS cell_hex, window_a, window_b,
           count(DISTINCT mmsi) FILTER (window_name = window_a) AS va,
           count(DISTINCT mmsi) FILTER (window_name = window_b) AS vb
    FROM cell_pings
    JOIN compared_windows ON window_name IN (window_a, window_b)
    WHERE window_a IN (FROM reported) AND window_b IN (FROM reported)
    GROUP BY ALL
)
