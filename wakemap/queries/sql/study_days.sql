SELECT window_name, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
FROM study_windows
