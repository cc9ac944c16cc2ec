-- uses: labelled_cohort
SELECT id,
       if(row_number() OVER (ORDER BY md5('42:' || id), id) <= (3 * count(*) OVER () + 9) // 10,
          'holdout', 'fit') AS side
FROM labelled_cohort
