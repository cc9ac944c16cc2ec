-- uses: filled_values, variance_filter, training_sides
WITH known AS (
    SELECT fold, position, raw FROM filled_values JOIN training_sides USING (id)
), filled AS (
    SELECT fold, position, middle, coalesce(raw, middle) AS value
    FROM known
    JOIN (SELECT fold, position, coalesce(median(raw), 0) AS middle FROM known GROUP BY ALL)
        USING (fold, position)
)
SELECT fold, position, feature, coalesce(any_value(middle), 0) AS median,
       coalesce(avg(value), 0) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS scale
FROM (SELECT unnest(range(5))::INT AS fold, position, feature FROM variance_filter WHERE kept)
LEFT JOIN filled USING (fold, position)
GROUP BY ALL
