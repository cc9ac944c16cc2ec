-- The curves of each group `grp` of a table `population`.
WITH counts AS (
    SELECT grp, os_years,
           (sum(count(*)) OVER (PARTITION BY grp ORDER BY os_years DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (os_status) AS n_deaths,
           count(*) FILTER (NOT os_status) AS n_censored
    FROM population
    GROUP BY grp, os_years
)
SELECT *,
       product(1 - n_deaths / n_at_risk) OVER so_far AS survival,
       sum(n_deaths / n_at_risk) OVER so_far AS cumulative_hazard,
       product(if(n_censored = 0, 1, 1 - n_censored / (n_at_risk - n_deaths))) OVER so_far
           AS uncensored_prob
FROM counts
WINDOW so_far AS (PARTITION BY grp ORDER BY os_years)
