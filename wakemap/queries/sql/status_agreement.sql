SELECT region, window_name, label, count(*) AS cells,
       floor((avg(anchor_share) + 1e-9) * 1000 + 0.5) / 1000 AS mean_anchor_share,
       floor((median(anchor_share) + 1e-9) * 1000 + 0.5) / 1000 AS median_anchor_share
FROM cell_anchor_share
GROUP BY ALL
