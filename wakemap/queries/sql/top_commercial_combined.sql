SELECT region, window_name,
       (row_number() OVER (PARTITION BY region, window_name ORDER BY vessels DESC, cell))::INT AS rank,
       cell_hex, vessels AS cargo_tanker_vessels, pings
FROM strata
WHERE stratum = 'commercial'
QUALIFY rank <= 20
