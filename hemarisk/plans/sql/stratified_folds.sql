-- uses: labelled_cohort
SELECT id, os_status,
       ((row_number() OVER (ORDER BY os_status, md5('42:' || id), id) - 1) % 5)::INT AS fold
FROM labelled_cohort
