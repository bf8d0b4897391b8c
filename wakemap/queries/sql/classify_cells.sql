SELECT strata.*,
       CASE WHEN median_sog + 1e-9 < 1 AND pings + 1e-9 >= pings_gate THEN 'anchored/moored'
            WHEN vessels + 1e-9 < vessels_gate THEN 'unclassified'
            WHEN median_sog + 1e-9 >= 6 THEN 'shipping lane'
            ELSE 'maneuvering/harbor' END AS label
FROM strata
JOIN activity_gates USING (region, window_name, stratum)
