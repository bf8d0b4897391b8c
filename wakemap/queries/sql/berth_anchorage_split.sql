SELECT region, window_name, cell,
       count(*) FILTER (status = 1) AS anchor_pings, count(*) FILTER (status = 5) AS moored_pings,
       ['anchorage', 'undecided', 'berth'][2 + sign(moored_pings - anchor_pings)] AS kind
FROM labelled_pings
WHERE label = 'anchored/moored'
GROUP BY region, window_name, cell
