SELECT mmsi, date, count(*) AS instants, median(seconds) AS median_interval_s, max(seconds) AS max_interval_s,
       count(CASE WHEN seconds > 1800 THEN 1 END) AS gaps
FROM (
    SELECT *, date_diff('second', lag(moment) OVER (PARTITION BY mmsi, date ORDER BY moment), moment) AS seconds
    FROM (SELECT DISTINCT mmsi, base_date_time AS moment, base_date_time::DATE AS date FROM valid_reports)
    WHERE moment IS NOT NULL
)
GROUP BY ALL
