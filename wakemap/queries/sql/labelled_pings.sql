SELECT p.*, label
FROM cell_pings p
JOIN commercial_cells USING (region, window_name, cell)
WHERE lower(category) IN ('cargo', 'tanker')
