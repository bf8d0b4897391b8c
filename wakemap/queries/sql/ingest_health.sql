SELECT region, date, rows_bbox / rows_raw AS bbox_retention,
       (rows_bbox - rows_clean) / nullif(rows_bbox, 0) AS drop_share,
       20 * (rows_bbox - rows_clean) > rows_bbox AS over_5_percent,
       min(longitude) AS min_lon, max(longitude) AS max_lon, min(latitude) AS min_lat, max(latitude) AS max_lat
FROM ingest_funnel
LEFT JOIN clean_pings USING (region, date)
GROUP BY ALL
