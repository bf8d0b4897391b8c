WITH instants AS (
    SELECT region, mmsi, base_date_time AS moment, bool_and(sog < 1) AS resting
    FROM clean_pings
    WHERE base_date_time IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(lag(resting) OVER track AND date_diff('second', lag(moment) OVER track, moment) <= 1800, false)
              AS continues
    FROM instants
    WINDOW track AS (PARTITION BY region, mmsi ORDER BY moment)
)
SELECT region, mmsi, min(moment) AS started, max(moment) AS ended,
       date_diff('second', min(moment), max(moment)) AS duration_s, count(*) AS instants
FROM (SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY region, mmsi ORDER BY moment) AS stay FROM marked)
WHERE resting
GROUP BY region, mmsi, stay
