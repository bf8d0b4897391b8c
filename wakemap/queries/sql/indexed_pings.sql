SELECT p.*, c.resolution, cell, hour(base_date_time) AS hour, coalesce(known_category, 'Unknown') AS category
FROM clean_pings p
JOIN study_regions r USING (region)
JOIN position_cells c
  ON c.latitude = p.latitude AND c.longitude = p.longitude AND c.resolution = coalesce(r.resolution, 8)
JOIN code_categories ON vessel_type IS NOT DISTINCT FROM reported_code
