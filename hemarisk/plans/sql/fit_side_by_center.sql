-- uses: fit_side
SELECT center AS grp, os_years, os_status FROM fit_side
