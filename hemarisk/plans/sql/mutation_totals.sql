-- uses: mutations
-- Every id in the mutation tables; undefined statistics are 0 and infinite ones null.
WITH totals AS (
    SELECT cohort, id,
           count(*) AS n_mutations,
           count(DISTINCT gene) AS n_unique_genes,
           count(DISTINCT effect) AS n_distinct_effects,
           count(*) FILTER (v > 3e-1) AS n_clonal,
           count(*) FILTER (v <= 3e-1) AS n_subclonal,
           [avg(v), max(v), if(bool_or(isinf(v)), 0, stddev_samp(if(isinf(v), 0, v))), min(v)] AS raw
    FROM (SELECT *, if(isnan(vaf), NULL, vaf) AS v FROM mutations)
    GROUP BY cohort, id
)
SELECT cohort, id, n_mutations, n_unique_genes,
       vaf[1] AS mean_vaf, vaf[2] AS max_vaf, vaf[3] AS std_vaf, vaf[4] AS min_vaf,
       n_distinct_effects, n_clonal, n_subclonal, n_clonal / (n_mutations + 1) AS clonal_ratio
FROM (
    SELECT *, [CASE WHEN x IS NULL OR isnan(x) THEN 0 WHEN isfinite(x) THEN x END FOR x IN raw] AS vaf
    FROM totals
)
