SELECT vessel_type AS reported_code, label AS type_label,
       coalesce(category, CASE
           WHEN vessel_type IS NULL THEN 'Not available'
           WHEN vessel_type BETWEEN 1 AND 99 THEN
               ['Reserved', 'Reserved', 'WIG', 'Special craft', 'High-speed craft', 'Special craft',
                'Passenger', 'Cargo', 'Tanker', 'Other'][vessel_type // 10 + 1]
       END) AS known_category
FROM (SELECT DISTINCT vessel_type FROM position_reports)
LEFT JOIN vessel_types ON vessel_type = code
