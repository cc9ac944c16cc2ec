-- uses: patients
-- One row per patient and lab feature.
WITH labs AS (
    SELECT cohort, id,
           unnest(['bm_blast', 'wbc', 'anc', 'monocytes', 'hb', 'plt']) AS lab,
           unnest([bm_blast, wbc, anc, monocytes, hb, plt]) AS x,
           unnest(range(6)) AS i
    FROM patients
), raw AS (
    SELECT cohort, id, lab AS feature, x AS value FROM labs
    UNION ALL
    SELECT cohort, id, lab || '_log', ln(1 + if(x < 0, 0, x)) FROM labs
    UNION ALL
    SELECT cohort, id,
           unnest(['ratio_', 'prod_']) || a.lab || '_' || b.lab,
           unnest([a.x / (b.x + 1e-2), a.x * b.x])
    FROM labs a JOIN labs b USING (cohort, id)
    WHERE a.i < b.i
)
SELECT cohort, id, feature, if(isfinite(value), value, NULL) AS value FROM raw
