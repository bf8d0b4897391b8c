SELECT region, date, mmsi, base_date_time, longitude, latitude, resolution, cell, hour, category
FROM indexed_pings
