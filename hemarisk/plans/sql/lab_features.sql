-- uses: lab_values
FROM lab_values PIVOT (first(value) FOR feature IN (
    bm_blast, wbc, anc, monocytes, hb, plt, bm_blast_log, wbc_log, anc_log, monocytes_log, hb_log,
    plt_log, ratio_bm_blast_wbc, prod_bm_blast_wbc, ratio_bm_blast_anc, prod_bm_blast_anc,
    ratio_bm_blast_monocytes, prod_bm_blast_monocytes, ratio_bm_blast_hb, prod_bm_blast_hb,
    ratio_bm_blast_plt, prod_bm_blast_plt, ratio_wbc_anc, prod_wbc_anc, ratio_wbc_monocytes,
    prod_wbc_monocytes, ratio_wbc_hb, prod_wbc_hb, ratio_wbc_plt, prod_wbc_plt, ratio_anc_monocytes,
    prod_anc_monocytes, ratio_anc_hb, prod_anc_hb, ratio_anc_plt, prod_anc_plt, ratio_monocytes_hb,
    prod_monocytes_hb, ratio_monocytes_plt, prod_monocytes_plt, ratio_hb_plt, prod_hb_plt
) GROUP BY cohort, id)
