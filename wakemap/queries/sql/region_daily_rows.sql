SELECT region, date, count(*) AS rows_clean
FROM clean_pings
GROUP BY ALL
