SELECT mmsi, count(*) AS categories, sum(n)::BIGINT AS pings,
       first(category ORDER BY n DESC, category) AS main_category, max(n) / sum(n) AS main_share,
       list_has_all(list(lower(category)), ['cargo', 'tanker']) AS cargo_and_tanker
FROM (
    SELECT mmsi, coalesce(known_category, 'Unknown') AS category, count(*) AS n
    FROM valid_reports
    JOIN code_categories ON vessel_type IS NOT DISTINCT FROM reported_code
    GROUP BY ALL
)
WHERE category <> 'Not available'
GROUP BY mmsi
HAVING count(*) >= 2
