WITH rectangles AS (
    SELECT transits,
           degrees((-20000000 + 100 * px) / 6378137) AS west, degrees((-20000000 + 100 * (px + 1)) / 6378137) AS east,
           degrees(atan(sinh((8000000 - 100 * (py + 1)) / 6378137))) AS south,
           degrees(atan(sinh((8000000 - 100 * py) / 6378137))) AS north
    FROM transit_pixels
    WHERE transits IS NOT NULL
),
pieces AS (
    SELECT transits, floor(west * 1000)::BIGINT + dx AS ix, floor(south * 1000)::BIGINT + dy AS iy,
           least(east, (ix + 1) / 1000) - greatest(west, ix / 1000) AS width,
           least(north, (iy + 1) / 1000) - greatest(south, iy / 1000) AS height
    FROM rectangles, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS steps(dx, dy)
)
SELECT ix, iy, weighted_avg(transits, width * height) AS mean_transits, ln(1 + mean_transits) AS log_transits
FROM pieces
WHERE least(width, height) >= 1e-9
GROUP BY ix, iy
HAVING mean_transits > 0
