SELECT region, window_name, coalesce(known_category, format('Unknown (code {})', vessel_type)) AS category,
       count(DISTINCT mmsi) AS vessels, count(*) AS pings
FROM window_pings
JOIN code_categories ON vessel_type IS NOT DISTINCT FROM reported_code
GROUP BY ALL
