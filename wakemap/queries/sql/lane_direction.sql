WITH sectors AS (
    SELECT region, window_name, cell, floor((cog + 22.5) / 45)::INT % 8 * 45 AS course, count(*) AS n
    FROM labelled_pings
    WHERE sog >= 6 AND cog >= 0 AND cog < 360
    GROUP BY ALL
),
main AS (
    SELECT region, window_name, cell, sum(n) AS total,
           first(course ORDER BY n DESC, course) AS main_course, max(n) AS most
    FROM sectors
    GROUP BY ALL
)
SELECT c.region, c.window_name, c.cell, coalesce(total, 0)::BIGINT AS moving_pings, main_course,
       most / total AS main_share, coalesce(o.n, 0) / total AS opposite_share
FROM commercial_cells c
LEFT JOIN main USING (region, window_name, cell)
LEFT JOIN sectors o
  ON o.region = c.region AND o.window_name = c.window_name AND o.cell = c.cell AND o.course = (main_course + 180) % 360
WHERE label = 'shipping lane'
