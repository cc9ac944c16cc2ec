-- uses: both_sides
SELECT 'bm_blast' AS name, center AS grp, os_years, os_status, bm_blast AS risk
FROM both_sides
WHERE side = 'holdout' AND bm_blast IS NOT NULL
