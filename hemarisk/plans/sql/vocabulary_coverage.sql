-- uses: patient_terms
SELECT kind, term, train_support, test_support,
       CASE WHEN NOT kept THEN 'ignored' WHEN test_support = 0 THEN 'unseen' ELSE 'shared' END
           AS status
FROM (
    SELECT kind, term,
           count(*) FILTER (cohort = 'train') AS train_support,
           count(*) FILTER (cohort = 'test') AS test_support,
           train_support >= if(kind = 'token', 8, 5) AS kept
    FROM patient_terms GROUP BY kind, term
)
WHERE kept OR test_support > 0
