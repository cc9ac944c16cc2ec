-- uses: marker_risks
WITH cells AS (
    SELECT name AS lab, risk AS cut, os_years, count(*) AS size, count(*) FILTER (os_status) AS died
    FROM marker_risks
    WHERE name <> 'n_mutations' AND risk IS NOT NULL
    GROUP BY ALL
), times AS (
    SELECT lab, os_years, sum(died)::DOUBLE AS d,
           (sum(sum(size)) OVER (PARTITION BY lab ORDER BY os_years DESC))::DOUBLE AS n
    FROM cells GROUP BY lab, os_years
), low AS (
    SELECT lab, cut, os_years, d, n,
           (sum(coalesce(size, 0)) OVER up_to_cut)::DOUBLE AS ended,
           (sum(coalesce(died, 0)) OVER up_to_cut)::DOUBLE AS died
    FROM (SELECT DISTINCT lab, cut FROM cells)
    JOIN times USING (lab)
    LEFT JOIN cells USING (lab, cut, os_years)
    WINDOW up_to_cut AS (PARTITION BY lab, os_years ORDER BY cut)
), tests AS (
    SELECT lab, cut, max(m)::BIGINT AS n_low, (max(n) - max(m))::BIGINT AS n_high,
           sum(died - d * m / n) ^ 2
               / nullif(sum(d * m / n * (1 - m / n) * (n - d) / nullif(n - 1, 0)), 0) AS chi_square
    FROM (SELECT *, sum(ended) OVER (PARTITION BY lab, cut ORDER BY os_years DESC) AS m FROM low)
    GROUP BY lab, cut
    HAVING least(n_low, n_high) >= 10
    QUALIFY chi_square >= max(chi_square) OVER (PARTITION BY lab) * (1 - 1e-9)
)
FROM tests QUALIFY cut = min(cut) OVER (PARTITION BY lab)
