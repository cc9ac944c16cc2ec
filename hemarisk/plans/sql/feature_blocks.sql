-- uses: fit_vocabulary
-- Every feature with the block that it is in and its place there.
WITH labs AS (
    SELECT unnest(['bm_blast', 'wbc', 'anc', 'monocytes', 'hb', 'plt']) AS lab, unnest(range(6)) AS i
), named AS (
    SELECT 1 AS block, NULL AS kind, i AS place, lab AS feature FROM labs
    UNION ALL
    SELECT 2, NULL, i, lab || '_log' FROM labs
    UNION ALL
    SELECT 3, NULL, 100 * a.i + 10 * b.i + unnest([0, 1]),
           unnest(['ratio_', 'prod_']) || a.lab || '_' || b.lab
    FROM labs a JOIN labs b ON a.i < b.i
    UNION ALL
    SELECT 4, NULL, unnest(range(5)),
           unnest(['cyto_missing', 'cyto_n_clones', 'cyto_n_abn', 'cyto_normal', 'cyto_complex'])
    UNION ALL
    SELECT 6, NULL, unnest(range(10)),
           unnest(['n_mutations', 'n_unique_genes', 'mean_vaf', 'max_vaf', 'std_vaf', 'min_vaf',
                   'n_distinct_effects', 'n_clonal', 'n_subclonal', 'clonal_ratio'])
    UNION ALL
    SELECT block, kind, position, prefix || concat_ws('_', term, term2) || suffix
    FROM fit_vocabulary JOIN (VALUES
        (5, 'token', 'cyto_', ''), (7, 'gene', 'has_', ''), (8, 'gene', 'cnt_', ''),
        (9, 'gene', 'vaf_', ''), (10, 'effect', 'eff_', ''), (11, 'pair', 'comut_', ''),
        (12, 'chromosome', 'chr_', '_muts')
    ) AS blocks (block, kind, prefix, suffix) USING (kind)
)
SELECT *, row_number() OVER (ORDER BY block, place)::INT AS position FROM named
