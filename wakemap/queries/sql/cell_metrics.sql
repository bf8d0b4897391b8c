SELECT * EXCLUDE (cell_hex)
FROM grid_cells
