WITH members AS (
    SELECT *, unnest(['classification', 'commercial_density']) AS layer
    FROM commercial_cells
    WHERE label <> 'unclassified'
    UNION ALL BY NAME
    SELECT *, unnest(['all_traffic_density', 'median_speed']) AS layer FROM grid_cells
),
scaled AS (
    SELECT *,
           if(layer LIKE '%density', max(vessels) OVER (PARTITION BY region, window_name, layer), NULL) AS legend_max,
           if(layer = 'median_speed', least(median_sog, 15) / 15, ln(1 + vessels) / ln(1 + legend_max)) AS t
    FROM members
),
painted AS (
    SELECT *, if(t <= 0.5, [13, 8, 135], [204, 71, 120]) AS low, if(t <= 0.5, [204, 71, 120], [240, 249, 33]) AS high,
           if(t <= 0.5, 2 * t, 2 * t - 1) AS f
    FROM scaled
)
SELECT region, window_name, layer, cell_hex, if(t IS NULL, label, NULL) AS label, vessels, pings,
       floor((median_sog + 1e-9) * 10 + 0.5) / 10 AS med_sog, legend_max, t, rgb[1] AS r, rgb[2] AS g, rgb[3] AS b
FROM (
    SELECT *, CASE WHEN t IS NOT NULL THEN [round_even(low[k] + (high[k] - low[k]) * f, 0)::INT FOR k IN [1, 2, 3]]
                   WHEN label = 'shipping lane' THEN [86, 180, 233]
                   WHEN label = 'anchored/moored' THEN [213, 94, 0]
                   ELSE [240, 228, 66] END AS rgb
    FROM painted
)
