SELECT lab, id, value,
       rank() OVER (PARTITION BY lab ORDER BY value)
           + (count(*) OVER (PARTITION BY lab, value) - 1) / 2 AS mean_rank
FROM clinical_train UNPIVOT (value FOR lab IN (bm_blast, wbc, anc, monocytes, hb, plt))
WHERE isfinite(value)
