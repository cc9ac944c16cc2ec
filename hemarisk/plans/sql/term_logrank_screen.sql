-- uses: all_labelled as population, life_tables, fit_vocabulary, vocabulary_grid
WITH carriers AS (
    SELECT kind, position, os_years, count(*) AS n, count(*) FILTER (os_status) AS died
    FROM vocabulary_grid JOIN population USING (id)
    WHERE cohort = 'train' AND n_rows > 0
    GROUP BY ALL
), steps AS (
    SELECT *,
           sum(n) OVER (PARTITION BY kind, position ORDER BY os_years DESC) / n_at_risk AS share
    FROM fit_vocabulary
    LEFT JOIN life_tables ON true
    LEFT JOIN carriers USING (kind, position, os_years)
    WHERE kind IN ('gene', 'pair', 'token')
)
SELECT kind, position, term, term2,
       coalesce(sum(n), 0)::BIGINT AS n_carriers,
       coalesce(sum(died), 0)::BIGINT AS observed,
       coalesce(sum(n_deaths * share), 0) AS expected,
       coalesce(
           sum(n_deaths * share * (1 - share) * (n_at_risk - n_deaths) / nullif(n_at_risk - 1, 0)), 0
       ) AS variance,
       (observed - expected) ^ 2 / nullif(variance, 0) AS chi_square
FROM steps
GROUP BY kind, position, term, term2
