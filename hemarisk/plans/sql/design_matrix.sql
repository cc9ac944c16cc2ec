-- uses: filled_values, variance_filter
SELECT id, os_years, os_status,
       coalesce(list((value - mean) / sqrt(variance) ORDER BY position) FILTER (kept), []) AS features
FROM filled_values
JOIN variance_filter USING (position)
JOIN (SELECT position, avg(value) AS mean FROM filled_values GROUP BY ALL) USING (position)
GROUP BY ALL
