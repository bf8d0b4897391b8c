WITH RECURSIVE
places AS (
    SELECT DISTINCT latitude, longitude, coalesce(resolution, 8) AS resolution
    FROM clean_pings
    JOIN study_regions USING (region)
),
polar AS (
    SELECT places.*, face,
           radians(latitude) AS phi, radians(longitude) - f.lon AS east,
           acos(least(sin(f.lat) * sin(phi) + cos(f.lat) * cos(phi) * cos(east), 1)) AS arc,
           azimuth - atan2(cos(phi) * sin(east), cos(f.lat) * sin(phi) - sin(f.lat) * cos(phi) * cos(east))
               - resolution % 2 * asin(sqrt(3 / 28)) AS angle
    FROM places, (SELECT face, lat::DOUBLE AS lat, lon::DOUBLE AS lon, azimuth::DOUBLE AS azimuth FROM h3_faces) f
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, resolution ORDER BY arc) = 1
),
plane AS (
    SELECT latitude, longitude, resolution, face,
           tan(arc) / ((3 - sqrt(5)) / 2) * pow(sqrt(7), resolution) AS radius,
           radius * (cos(angle) + sin(angle) / sqrt(3)) AS u,
           radius * 2 * sin(angle) / sqrt(3) AS v
    FROM polar
),
nearest AS (
    SELECT latitude, longitude, resolution, face, floor(u)::BIGINT + du AS i, floor(v)::BIGINT + dv AS j
    FROM plane, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS corners(du, dv)
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, resolution
        ORDER BY (i - u) * (i - u) - (i - u) * (j - v) + (j - v) * (j - v)) = 1
),
climb(latitude, longitude, resolution, face, level, i, j, digits) AS (
    SELECT latitude, longitude, resolution, face, resolution, i, j, []::BIGINT[] FROM nearest
    UNION ALL
    SELECT latitude, longitude, resolution, face, level - 1, up_i, up_j,
           list_prepend((4 * (i - if(odd, 2 * up_i + up_j, 3 * up_i - up_j))
                         + 2 * (j - if(odd, 3 * up_j - up_i, up_i + 2 * up_j)) + 7) % 7, digits)
    FROM (
        SELECT *, level % 2 = 1 AS odd,
               round(if(odd, 3 * i - j, 2 * i + j) / 7)::BIGINT AS up_i,
               round(if(odd, i + 2 * j, 3 * j - i) / 7)::BIGINT AS up_j
        FROM climb
        WHERE level > 0
    )
),
based AS (
    SELECT latitude, longitude, resolution, base, digits,
           turns[if(len(turns) = 1, 0, coalesce([d FOR d IN digits IF d > 0][1], 0)) + 1] AS sixths
    FROM climb
    JOIN h3_base_cells USING (face, i, j)
    WHERE level = 0
)
SELECT latitude, longitude, resolution,
       ((1::BIGINT << 59) + (resolution::BIGINT << 52) + (base::BIGINT << 45) + list_sum([
           coalesce(digits[k] * pow(5, sixths)::BIGINT % 7, 7) << (45 - 3 * k) FOR k IN range(1, 16)
       ]))::BIGINT AS cell
FROM based
