-- uses: filled_lab_values
FROM (
    SELECT cohort, id, feature, (value - mean) / scale AS value
    FROM filled_lab_values JOIN (
        SELECT feature,
               coalesce(avg(known), 0) AS mean,
               if(min(known) < max(known), stddev_pop(known), 1) AS scale
        FROM (SELECT feature, if(cohort = 'train', value, NULL) AS known FROM filled_lab_values)
        GROUP BY feature
    ) USING (feature)
) PIVOT (first(value) FOR feature IN (bm_blast, wbc, anc, monocytes, hb, plt) GROUP BY cohort, id)
