WITH boxes AS (
    SELECT region, 6378137 * radians(min_lon) AS west, 6378137 * radians(max_lon) AS east,
           6378137 * ln(tan(pi() / 4 + radians(min_lat) / 2)) AS south,
           6378137 * ln(tan(pi() / 4 + radians(max_lat) / 2)) AS north,
           ceil((west + 20000000 - 50) / 100)::BIGINT AS px0, ceil((8000000 - 50 - north) / 100)::BIGINT AS py0
    FROM study_regions
)
SELECT region, px, py, px - px0 AS clip_px, py - py0 AS clip_py,
       (-20000000 + 100 * px0)::DOUBLE AS origin_x, (8000000 - 100 * py0)::DOUBLE AS origin_y, transits
FROM transit_pixels
JOIN boxes ON -20000000 + 100 * px + 50 BETWEEN west AND east AND 8000000 - 100 * py - 50 BETWEEN south AND north
