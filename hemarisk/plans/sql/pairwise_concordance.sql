-- uses: censoring_weights
-- Both concordance indexes by `name` and `grp`, from all comparable pairs.
WITH pairs AS (
    SELECT i.name, i.grp, i.weight,
           if(abs(i.risk - j.risk) <= 1e-8, 5e-1, (i.risk > j.risk)::DOUBLE) AS score
    FROM censoring_weights i
    JOIN censoring_weights j ON i.name = j.name AND i.grp IS NOT DISTINCT FROM j.grp
    WHERE i.os_status AND i.risk IS NOT NULL AND j.risk IS NOT NULL
      AND (j.os_years > i.os_years OR (j.os_years = i.os_years AND NOT j.os_status))
), sums AS (
    SELECT name, grp, count(*) AS n_comparable, count(*) FILTER (score = 1) AS n_concordant,
           count(*) FILTER (score = 5e-1) AS n_tied, avg(score) AS harrell,
           fsum(score * weight) / nullif(fsum(weight), 0) AS ipcw
    FROM pairs GROUP BY ALL
), sizes AS (
    SELECT name, grp, count(risk) AS n_patients, count(risk) FILTER (os_status) AS n_deaths,
           count(risk) FILTER (weight IS NULL) AS n_unweighted
    FROM censoring_weights GROUP BY ALL
)
SELECT sizes.*, coalesce(n_comparable, 0) AS n_comparable, coalesce(n_concordant, 0) AS n_concordant,
       coalesce(n_tied, 0) AS n_tied, harrell,
       if(n_unweighted = 0 AND ipcw IS NOT NULL, 'ipcw', 'harrell') AS method,
       if(method = 'ipcw', ipcw, harrell) AS cindex
FROM sizes LEFT JOIN sums ON sums.name = sizes.name AND sums.grp IS NOT DISTINCT FROM sizes.grp
