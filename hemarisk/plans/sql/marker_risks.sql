-- uses: all_labelled
SELECT grp, os_years, os_status,
       unnest(['bm_blast', 'wbc', 'anc', 'monocytes', 'hb', 'plt', 'n_mutations']) AS name,
       unnest([bm_blast, wbc, anc, monocytes, hb, plt, n_mutations]) AS risk
FROM all_labelled
