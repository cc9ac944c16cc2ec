-- uses: clean_outcomes
SELECT id, center, os_years, os_status,
       if(isfinite(bm_blast), bm_blast, NULL) AS bm_blast,
       if(isfinite(wbc), wbc, NULL) AS wbc,
       if(isfinite(anc), anc, NULL) AS anc,
       if(isfinite(monocytes), monocytes, NULL) AS monocytes,
       if(isfinite(hb), hb, NULL) AS hb,
       if(isfinite(plt), plt, NULL) AS plt,
       (SELECT count(*) FROM molecular_train m WHERE m.id = c.id) AS n_mutations
FROM clinical_train c JOIN clean_outcomes USING (id)
