SELECT *
FROM classify_cells
WHERE stratum = 'commercial'
