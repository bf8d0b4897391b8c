SELECT file_date, count(*) AS n_rows, count(DISTINCT mmsi) AS vessels,
       count(*) - count(mmsi) AS null_mmsi,
       count(CASE WHEN mmsi < 100000000 OR mmsi > 999999999 THEN 1 END) AS bad_mmsi,
       min(longitude) AS min_lon, max(longitude) AS max_lon, min(latitude) AS min_lat, max(latitude) AS max_lat,
       count(*) - count(longitude) AS null_lon, count(*) - count(latitude) AS null_lat,
       min(sog) AS min_sog, max(sog) AS max_sog, count(*) - count(sog) AS null_sog,
       count(CASE WHEN sog > 40 THEN 1 END) AS sog_over_40,
       min(cog) AS min_cog, max(cog) AS max_cog, count(*) - count(cog) AS null_cog,
       count(*) - count(nullif(vessel_type, 0)) AS no_vtype, count(DISTINCT vessel_type) AS cnt_vessel_type,
       min(vessel_type) AS min_vtype, max(vessel_type) AS max_vtype,
       count(CASE WHEN transceiver = 'B' THEN 1 END) AS class_b_pings, count(DISTINCT transceiver) AS cnt_transceiver,
       count(DISTINCT status) AS cnt_status, min(status) AS min_status, max(status) AS max_status
FROM position_reports
GROUP BY ALL
