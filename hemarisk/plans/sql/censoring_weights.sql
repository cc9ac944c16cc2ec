-- uses: life_tables
-- The rows of a table `scored`, weighted by the censoring curve of their group `grp`.
SELECT s.*,
       coalesce(curve, 1) AS uncensored_prob,
       CASE
           WHEN NOT s.os_status OR s.os_years >= 7 THEN 0
           WHEN coalesce(curve, 1) > 0 AND s.os_years <= last_time THEN 1 / coalesce(curve, 1) ^ 2
       END AS weight
FROM scored s
LEFT JOIN (
    SELECT t.grp, t.os_years, max(l.os_years) AS last_time,
           arg_max(uncensored_prob, l.os_years) FILTER (l.os_years <= t.os_years) AS curve
    FROM (SELECT DISTINCT grp, os_years FROM scored) t
    JOIN life_tables l ON l.grp IS NOT DISTINCT FROM t.grp
    GROUP BY t.grp, t.os_years
) c ON c.grp IS NOT DISTINCT FROM s.grp AND c.os_years = s.os_years
