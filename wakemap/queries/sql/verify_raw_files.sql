WITH wanted AS (
    SELECT DISTINCT split_part(path, '/', 1) || strftime(date, '/ais-%Y-%m-%d.csv.zst') AS path
    FROM raw_files
    JOIN study_days ON true
),
known AS (
    SELECT fields[1] AS path, arg_max(fields[2], line_no) AS known_sha256
    FROM (SELECT line_no, regexp_extract_all(line, '\S+') AS fields FROM hash_registry)
    WHERE len(fields) = 2 AND fields[1] NOT LIKE '#%'
    GROUP BY ALL
)
SELECT path,
       CASE WHEN path NOT IN (FROM wanted) THEN 'unchecked'
            WHEN actual_sha256 IS NULL THEN 'missing'
            WHEN known_sha256 IS NULL THEN 'new'
            WHEN known_sha256 = actual_sha256 THEN 'ok'
            ELSE 'mismatch' END AS status,
       known_sha256, actual_sha256, coalesce(known_sha256, actual_sha256) AS saved_sha256
FROM (SELECT path, sha256(content) AS actual_sha256 FROM wanted LEFT JOIN raw_files USING (path))
FULL JOIN known USING (path)
